-- 100 equal-width bins of user CTR shared by arms 1 and 2.
WITH units AS (
  SELECT exp_group, user_id, count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views,
         CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
  FROM feed_actions
  WHERE CAST(time AS DATE) BETWEEN DATE '2025-03-24' AND DATE '2025-03-30' AND exp_group IN (1, 2)
  GROUP BY 1, 2
), v AS (SELECT exp_group, ctr FROM units WHERE ctr IS NOT NULL),
r AS (SELECT min(ctr) AS lo, max(ctr) AS hi FROM v),
binned AS (
  SELECT exp_group, CASE WHEN hi = lo THEN 0
              ELSE least(99, CAST(floor((ctr - lo) / ((hi - lo) / 100)) AS INTEGER)) END AS b0, ctr, lo, hi
  FROM v, r
), fixed AS (
  SELECT exp_group, CASE WHEN b0 > 0 AND ctr < lo + b0 * ((hi - lo) / 100) THEN b0 - 1
                         WHEN b0 < 99 AND hi > lo AND ctr >= lo + (b0 + 1) * ((hi - lo) / 100) THEN b0 + 1
                         ELSE b0 END AS bin
  FROM binned
), counts AS (SELECT exp_group, bin, count(*) AS n FROM fixed GROUP BY 1, 2),
grid AS (SELECT g.exp_group, CAST(b.range AS INTEGER) AS bin FROM (VALUES (1), (2)) g(exp_group), range(100) b)
SELECT grid.exp_group, grid.bin, lo + grid.bin * ((hi - lo) / 100) AS lower, lo + (grid.bin + 1) * ((hi - lo) / 100) AS upper,
       coalesce(n, 0) AS n
FROM grid CROSS JOIN r LEFT JOIN counts USING (exp_group, bin)
