-- Histograms of the A/A and A/B metrics, with the number of bins chosen from the values of both arms.
WITH units AS (
  SELECT CASE WHEN CAST(time AS DATE) < DATE '2025-03-24' THEN 'aa' ELSE 'ab' END AS week, exp_group, user_id,
         count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views
  FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '2025-03-17' AND DATE '2025-03-30' AND exp_group IN (0, 1, 2, 3)
  GROUP BY 1, 2, 3
), arms AS (
  SELECT exp_group, sum(likes) / CAST(nullif(sum(views), 0) AS DOUBLE) AS ctr FROM units WHERE week = 'ab' GROUP BY 1
), pairs AS (
  SELECT * FROM (VALUES ('aa', 2, 3), ('ab', 1, 2), ('ab', 0, 3)) t(week, a, b)
), vals AS (
  SELECT 'ctr' AS metric, a, b, exp_group, likes / CAST(nullif(views, 0) AS DOUBLE) AS v
  FROM units JOIN pairs USING (week) WHERE exp_group IN (a, b)
  UNION ALL
  SELECT 'smoothed_ctr', 1, 2, exp_group, (likes + 5.0::DOUBLE * ctr) / (views + 5.0::DOUBLE)
  FROM units JOIN arms USING (exp_group) WHERE week = 'ab' AND exp_group IN (1, 2)
  UNION ALL
  SELECT 'bucket_ctr', 1, 2, exp_group, sum(likes) / CAST(nullif(sum(views), 0) AS DOUBLE)
  FROM units WHERE week = 'ab' AND exp_group IN (1, 2)
  GROUP BY exp_group, CAST('0x' || left(md5(CAST(user_id AS VARCHAR)), 8) AS BIGINT) % 50
  UNION ALL
  SELECT 'linearized_likes', a, b, u.exp_group, likes - g.ctr * views
  FROM units u JOIN pairs p USING (week) JOIN arms g ON g.exp_group = p.a WHERE week = 'ab' AND u.exp_group IN (a, b)
), stats AS (
  SELECT metric, a, b, count(*) AS n, min(v) AS lo, max(v) AS hi, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
  FROM vals WHERE v IS NOT NULL GROUP BY 1, 2, 3
), edges AS (
  SELECT metric, a, b, lo, hi, CAST(CASE WHEN lo = hi THEN 1 ELSE ceil(greatest(
    CASE WHEN iqr = 0 THEN 2 * sqrt(n) ELSE least((hi - lo) * cbrt(n) / (2 * iqr), 2 * sqrt(n)) END, log2(n) + 1) * (1 - 1e-12)) END AS BIGINT) AS bins
  FROM stats
), grid AS (
  SELECT e.*, bin, lo + bin * (hi - lo) / bins AS lower, lo + (bin + 1) * (hi - lo) / bins AS upper
  FROM edges e, LATERAL (SELECT unnest(range(bins)) AS bin)
)
SELECT g.metric, g.a, g.b, arm AS exp_group, bins, bin, lower, upper,
       (SELECT count(*) FROM vals v WHERE v.metric = g.metric AND v.a = g.a AND v.b = g.b AND v.exp_group = arm
        AND (v.v >= lower OR bin = 0) AND (v.v < upper OR bin = bins - 1)) AS n
FROM grid g, LATERAL (SELECT unnest([g.a, g.b]) AS arm)
