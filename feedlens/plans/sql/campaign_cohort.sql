-- The 2025-03-10 ads cohort beside that day's other new users, day by day.
WITH rows AS (SELECT * FROM feed_actions WHERE CAST(time AS DATE) < DATE '2025-04-07'),
firsts AS (
  SELECT user_id, arg_min(CAST(time AS DATE), (time, source)) AS cohort_date, arg_min(source, (time, source)) AS source
  FROM rows GROUP BY 1
), active AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS d FROM rows)
, cohort AS (SELECT user_id, source = 'ads' AS campaign FROM firsts WHERE cohort_date = DATE '2025-03-10'),
offs AS (SELECT CAST(range AS INTEGER) AS "offset" FROM range(0, DATE '2025-04-06' - DATE '2025-03-10' + 1)),
act AS (
  SELECT CAST(a.d - DATE '2025-03-10' AS INTEGER) AS "offset", count(*) FILTER (WHERE campaign) AS campaign_active,
         count(*) FILTER (WHERE NOT campaign) AS other_active
  FROM active a JOIN cohort USING (user_id) WHERE a.d >= DATE '2025-03-10' GROUP BY 1
)
SELECT o."offset", (SELECT count(*) FILTER (WHERE campaign) FROM cohort) AS campaign_users,
       coalesce(campaign_active, 0) AS campaign_active,
       (SELECT count(*) FILTER (WHERE NOT campaign) FROM cohort) AS other_users, coalesce(other_active, 0) AS other_active
FROM offs o LEFT JOIN act USING ("offset") ORDER BY 1
