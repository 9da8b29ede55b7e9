-- Each arm's CTR as a ratio of sums.
WITH units AS (
  SELECT exp_group, user_id, count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views,
         CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
  FROM feed_actions
  WHERE CAST(time AS DATE) BETWEEN DATE '2025-03-24' AND DATE '2025-03-30' AND exp_group IN (0, 1, 2, 3)
  GROUP BY 1, 2
)
SELECT exp_group, count(*) AS users, CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(likes) AS DOUBLE) / NULLIF(sum(views), 0) AS ctr
FROM units GROUP BY 1 ORDER BY 1
