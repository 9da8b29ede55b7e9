-- New, retained and gone feed users per Monday week of 2025-02-06 .. 2025-04-07.
WITH w AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS week
  FROM feed_actions
  WHERE CAST(time AS DATE) >= DATE '2025-02-06' AND CAST(time AS DATE) <= DATE '2025-04-07'
), weeks AS (
  SELECT DISTINCT week FROM w UNION SELECT DISTINCT CAST(week + INTERVAL 7 DAY AS DATE) FROM w
), cur AS (
  SELECT a.week,
         count(*) FILTER (WHERE p.user_id IS NOT NULL) AS retained,
         count(*) FILTER (WHERE p.user_id IS NULL) AS new
  FROM w a LEFT JOIN w p ON p.user_id = a.user_id AND p.week = CAST(a.week - INTERVAL 7 DAY AS DATE)
  GROUP BY 1
), gone AS (
  SELECT CAST(a.week + INTERVAL 7 DAY AS DATE) AS week, -count(*) AS gone
  FROM w a LEFT JOIN w n ON n.user_id = a.user_id AND n.week = CAST(a.week + INTERVAL 7 DAY AS DATE)
  WHERE n.user_id IS NULL
  GROUP BY 1
)
SELECT weeks.week, CAST(coalesce(new, 0) AS BIGINT) AS new, CAST(coalesce(retained, 0) AS BIGINT) AS retained,
       CAST(coalesce(gone, 0) AS BIGINT) AS gone
FROM weeks LEFT JOIN cur USING (week) LEFT JOIN gone USING (week)
WHERE weeks.week <= DATE '2025-04-07'
  AND (coalesce(new, 0) <> 0 OR coalesce(retained, 0) <> 0 OR coalesce(gone, 0) <> 0)
ORDER BY 1
