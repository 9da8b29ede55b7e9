-- Users, views, likes and CTR per 15 minutes of 2025-04-02.
SELECT time_bucket(INTERVAL 15 MINUTE, time) AS bucket, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions WHERE CAST(time AS DATE) = DATE '2025-04-02'
GROUP BY 1 ORDER BY 1
