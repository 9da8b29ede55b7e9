-- Share of each first-day cohort per source active again 1, 7 and 28 days later.
WITH rows AS (SELECT * FROM feed_actions WHERE CAST(time AS DATE) < DATE '2025-04-07'),
firsts AS (
  SELECT user_id, arg_min(CAST(time AS DATE), (time, source)) AS cohort_date, arg_min(source, (time, source)) AS source
  FROM rows GROUP BY 1
), active AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS d FROM rows)
, sizes AS (SELECT cohort_date, source, count(*) AS cohort_users FROM firsts GROUP BY 1, 2),
offs AS (SELECT unnest([1, 7, 28]) AS "offset"),
grid AS (SELECT * FROM sizes, offs WHERE cohort_date + "offset" <= DATE '2025-04-06'),
back AS (
  SELECT c.cohort_date, c.source, CAST(a.d - c.cohort_date AS INTEGER) AS "offset", count(*) AS retained
  FROM active a JOIN firsts c USING (user_id) WHERE a.d - c.cohort_date IN (1, 7, 28) GROUP BY 1, 2, 3
)
SELECT g.cohort_date, g.source, CAST(g."offset" AS INTEGER) AS "offset", g.cohort_users,
       coalesce(b.retained, 0) AS retained, CAST(coalesce(b.retained, 0) AS DOUBLE) / g.cohort_users AS share
FROM grid g LEFT JOIN back b ON b.cohort_date = g.cohort_date AND b.source = g.source AND b."offset" = g."offset"
