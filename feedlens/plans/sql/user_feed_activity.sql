-- Views and likes per user and attribute tuple on 2025-04-06.
SELECT DATE '2025-04-06' AS event_date, user_id, os, gender, age,
       count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
FROM feed_actions WHERE CAST(time AS DATE) = DATE '2025-04-06'
GROUP BY user_id, os, gender, age
