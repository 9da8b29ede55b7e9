-- Slices of 2025-04-06 by OS, gender and age band.
WITH f AS (
  SELECT CAST(time AS DATE) AS d, user_id, count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions GROUP BY 1, 2
), pairs AS (
  SELECT CAST(time AS DATE) AS d, user_id AS s, receiver_id AS r, count(*) AS n FROM message_actions GROUP BY 1, 2, 3
), ms AS (
  SELECT d, s AS user_id, sum(n) AS messages_sent, count(*) AS users_sent FROM pairs GROUP BY 1, 2
), mr AS (
  SELECT d, r AS user_id, sum(n) AS messages_received, count(*) AS users_received FROM pairs GROUP BY 1, 2
), keys AS (
  SELECT d, user_id FROM f UNION SELECT d, user_id FROM ms UNION SELECT d, user_id FROM mr
), acts AS (
  SELECT user_id, time, os, gender, age FROM feed_actions
  UNION ALL SELECT user_id, time, os, gender, age FROM message_actions
), daily_latest AS (
  SELECT d, user_id, os, gender, age FROM (
    SELECT CAST(time AS DATE) AS d, user_id, os, gender, age,
           row_number() OVER (PARTITION BY user_id, CAST(time AS DATE)
                              ORDER BY time DESC, os NULLS FIRST, gender NULLS FIRST, age NULLS FIRST) AS rn
    FROM acts) WHERE rn = 1
), prof AS (
  SELECT k.d, k.user_id, p.os, p.gender, p.age FROM keys k
  LEFT JOIN LATERAL (SELECT os, gender, age FROM daily_latest l WHERE l.user_id = k.user_id AND l.d <= k.d
                     ORDER BY l.d DESC LIMIT 1) p ON true
), activity AS (
  SELECT k.d AS event_date, k.user_id, p.os, p.gender, p.age,
         coalesce(f.views, 0) AS views, coalesce(f.likes, 0) AS likes,
         coalesce(ms.messages_sent, 0) AS messages_sent, coalesce(mr.messages_received, 0) AS messages_received,
         CAST(coalesce(ms.users_sent, 0) AS BIGINT) AS users_sent,
         CAST(coalesce(mr.users_received, 0) AS BIGINT) AS users_received
  FROM keys k
  LEFT JOIN prof p ON p.d = k.d AND p.user_id = k.user_id
  LEFT JOIN f ON f.d = k.d AND f.user_id = k.user_id
  LEFT JOIN ms ON ms.d = k.d AND ms.user_id = k.user_id
  LEFT JOIN mr ON mr.d = k.d AND mr.user_id = k.user_id
), labeled AS (
  SELECT *, CASE WHEN gender IS NULL THEN 'unknown' WHEN gender = 0 THEN 'Male' ELSE 'Female' END AS gender_label,
         CASE WHEN age IS NULL OR age <= 0 THEN 'unknown' WHEN age <= 18 THEN '0-18' WHEN age <= 25 THEN '18-25'
              WHEN age <= 35 THEN '25-35' WHEN age <= 50 THEN '35-50' WHEN age <= 200 THEN '50+'
              ELSE 'unknown' END AS age_band
  FROM activity
), slices AS (
  SELECT event_date, metric, submetric, CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(views) AS BIGINT) AS views,
         CAST(sum(messages_sent) AS BIGINT) AS messages_sent, CAST(sum(messages_received) AS BIGINT) AS messages_received,
         CAST(sum(users_sent) AS BIGINT) AS users_sent, CAST(sum(users_received) AS BIGINT) AS users_received
  FROM (SELECT *, 'os' AS metric, coalesce(os, 'unknown') AS submetric FROM labeled
        UNION ALL SELECT *, 'gender', gender_label FROM labeled
        UNION ALL SELECT *, 'age', age_band FROM labeled)
  GROUP BY 1, 2, 3
)
SELECT event_date, metric, submetric, likes, views, messages_sent, messages_received, users_sent, users_received FROM slices WHERE event_date = DATE '2025-04-06'
