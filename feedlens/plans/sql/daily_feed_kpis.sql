-- Seven days of feed KPIs before 2025-04-07.
SELECT CAST(time AS DATE) AS event_date,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr,
       count(DISTINCT user_id) AS dau
FROM feed_actions
WHERE CAST(time AS DATE) >= DATE '2025-03-31' AND CAST(time AS DATE) < DATE '2025-04-07'
GROUP BY 1
ORDER BY 1
