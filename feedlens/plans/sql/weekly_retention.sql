-- Share of each first-week feed cohort active 0..8 weeks later, through the week of 2025-04-06.
WITH rows AS (SELECT * FROM feed_actions WHERE CAST(time AS DATE) < DATE '2025-04-07'),
firsts AS (
  SELECT user_id, CAST(date_trunc('week', CAST(min(time) AS DATE)) AS DATE) AS cohort_week FROM rows GROUP BY 1
), weekly AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS week FROM rows
), sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM firsts GROUP BY 1),
offs AS (SELECT CAST(range AS INTEGER) AS week_offset FROM range(0, 9)),
grid AS (
  SELECT * FROM sizes, offs
  WHERE cohort_week + 7 * week_offset <= CAST(date_trunc('week', DATE '2025-04-06') AS DATE)
), back AS (
  SELECT f.cohort_week, CAST((w.week - f.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active
  FROM weekly w JOIN firsts f USING (user_id) GROUP BY 1, 2
)
SELECT g.cohort_week, g.week_offset, g.cohort_users, coalesce(b.active, 0) AS active,
       CAST(coalesce(b.active, 0) AS DOUBLE) / g.cohort_users AS share
FROM grid g LEFT JOIN back b ON b.cohort_week = g.cohort_week AND b.week_offset = g.week_offset
