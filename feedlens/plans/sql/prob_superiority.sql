-- Exact share of (arm 1, arm 2) user pairs where arm 1's CTR is larger.
WITH units AS (
  SELECT exp_group, user_id, count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views,
         CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
  FROM feed_actions
  WHERE CAST(time AS DATE) BETWEEN DATE '2025-03-24' AND DATE '2025-03-30' AND exp_group IN (1, 2)
  GROUP BY 1, 2
), a AS (SELECT ctr FROM units WHERE exp_group = 1 AND ctr IS NOT NULL),
b AS (SELECT ctr FROM units WHERE exp_group = 2 AND ctr IS NOT NULL)
SELECT (SELECT count(*) FROM a) AS n_a, (SELECT count(*) FROM b) AS n_b,
       (SELECT CAST(count(*) FILTER (WHERE a.ctr > b.ctr) AS DOUBLE) / NULLIF(count(*), 0) FROM a, b) AS p
