-- Daily feed and messenger KPIs over the 28 days before 2025-04-07.
WITH f AS (
  SELECT CAST(time AS DATE) AS event_date, count(DISTINCT user_id) AS feed_users,
         count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes,
         count(DISTINCT post_id) AS post_count
  FROM feed_actions
  WHERE CAST(time AS DATE) >= DATE '2025-03-10' AND CAST(time AS DATE) < DATE '2025-04-07'
  GROUP BY 1
), m AS (
  SELECT CAST(time AS DATE) AS event_date, count(DISTINCT user_id) AS msg_users, count(*) AS messages
  FROM message_actions
  WHERE CAST(time AS DATE) >= DATE '2025-03-10' AND CAST(time AS DATE) < DATE '2025-04-07'
  GROUP BY 1
), j AS (
  SELECT coalesce(f.event_date, m.event_date) AS event_date,
         coalesce(feed_users, 0) AS feed_users, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
         coalesce(post_count, 0) AS post_count, coalesce(msg_users, 0) AS msg_users,
         coalesce(messages, 0) AS messages
  FROM f FULL JOIN m ON f.event_date = m.event_date
)
SELECT event_date, feed_users, views, likes,
       CAST(likes AS DOUBLE) / NULLIF(views, 0) AS ctr,
       CAST(views AS DOUBLE) / NULLIF(feed_users, 0) AS mean_views,
       CAST(likes AS DOUBLE) / NULLIF(feed_users, 0) AS mean_likes,
       post_count, CAST(post_count AS DOUBLE) / NULLIF(feed_users, 0) AS mean_post,
       msg_users, messages, CAST(messages AS DOUBLE) / NULLIF(msg_users, 0) AS mean_messages
FROM j
ORDER BY event_date
