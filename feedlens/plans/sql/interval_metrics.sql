-- Closed 15-minute buckets of 2025-04-02 10:45 .. 14:45 UTC.
WITH tagged AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS bucket, user_id, action FROM feed_actions WHERE time >= TIMESTAMPTZ '2025-04-02 10:45:00+00' AND time < TIMESTAMPTZ '2025-04-02 14:45:00+00'
  UNION ALL
  SELECT time_bucket(INTERVAL 15 MINUTE, time), user_id, 'msg' FROM message_actions WHERE time >= TIMESTAMPTZ '2025-04-02 10:45:00+00' AND time < TIMESTAMPTZ '2025-04-02 14:45:00+00'
), per_user AS (
  SELECT bucket, user_id, count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes,
         bool_or(action = 'msg') AS has_msg, bool_or(action <> 'msg') AS has_feed
  FROM tagged GROUP BY 1, 2
), series AS (
  SELECT bucket, CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
         CAST(sum(likes) AS DOUBLE) / NULLIF(sum(views), 0) AS ctr,
         count(*) FILTER (WHERE has_msg) AS msg_users,
         count(*) FILTER (WHERE has_feed AND NOT has_msg) AS feed_only_users
  FROM per_user GROUP BY 1
)
SELECT * FROM series ORDER BY bucket
