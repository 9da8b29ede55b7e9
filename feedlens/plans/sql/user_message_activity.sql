-- Messages sent and received and distinct counterparts per user on 2025-04-06.
WITH m AS (SELECT * FROM message_actions WHERE CAST(time AS DATE) = DATE '2025-04-06'),
s AS (SELECT user_id, count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent FROM m GROUP BY 1),
r AS (SELECT receiver_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
      FROM m GROUP BY 1)
SELECT DATE '2025-04-06' AS event_date, coalesce(s.user_id, r.user_id) AS user_id,
       coalesce(messages_sent, 0) AS messages_sent, coalesce(users_sent, 0) AS users_sent,
       coalesce(messages_received, 0) AS messages_received, coalesce(users_received, 0) AS users_received
FROM s FULL JOIN r ON s.user_id = r.user_id
