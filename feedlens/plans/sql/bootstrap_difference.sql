-- Treatment minus control bootstrap CTR: interval and share above zero.
WITH units AS (
  SELECT exp_group, user_id, count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views,
         CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
  FROM feed_actions
  WHERE CAST(time AS DATE) BETWEEN DATE '2025-03-24' AND DATE '2025-03-30' AND exp_group IN (1, 2)
  GROUP BY 1, 2
), reps AS (
  SELECT exp_group, user_id, likes, views, CAST(r.range AS INTEGER) AS replicate,
         (CAST(('0x' || substr(md5('0:' || exp_group || ':' || user_id || ':' || r.range), 1, 8)) AS BIGINT) + 0.5)
           / 4294967296.0 AS u
  FROM units, range(2000) r
), boot AS (
  SELECT exp_group, replicate,
         CAST(sum(w * likes) AS DOUBLE) / NULLIF(sum(w * views), 0) AS ctr
  FROM (SELECT *, CASE WHEN u <= 0.36787944117144233 THEN 0 WHEN u <= 0.7357588823428847 THEN 1 WHEN u <= 0.9196986029286058 THEN 2 WHEN u <= 0.9810118431238463 THEN 3 WHEN u <= 0.9963401531726563 THEN 4 WHEN u <= 0.9994058151824183 THEN 5 WHEN u <= 0.999916758850712 THEN 6 WHEN u <= 0.9999897508033253 THEN 7 WHEN u <= 0.999998874797402 THEN 8 WHEN u <= 0.9999998885745216 THEN 9 WHEN u <= 0.9999999899522336 THEN 10 WHEN u <= 0.9999999991683892 THEN 11 WHEN u <= 0.9999999999364022 THEN 12 WHEN u <= 0.9999999999954802 THEN 13 WHEN u <= 0.9999999999997 THEN 14 WHEN u <= 0.9999999999999813 THEN 15 WHEN u <= 0.9999999999999989 THEN 16 WHEN u <= 0.9999999999999999 THEN 17 WHEN u <= 1.0 THEN 18 ELSE 19 END AS w FROM reps) GROUP BY 1, 2
), d AS (
  SELECT t.ctr - c.ctr AS diff FROM boot t JOIN boot c ON t.replicate = c.replicate
  WHERE t.exp_group = 2 AND c.exp_group = 1 AND t.ctr IS NOT NULL AND c.ctr IS NOT NULL
)
SELECT count(*) AS replicates, avg(diff) AS mean_diff, quantile_cont(diff, 0.025) AS lower,
       quantile_cont(diff, 0.975) AS upper, avg(CASE WHEN diff > 0 THEN 1.0 ELSE 0.0 END) AS share_positive
FROM d
