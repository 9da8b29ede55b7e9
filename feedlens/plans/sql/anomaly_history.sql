-- Every alert over the whole span before 2025-04-07.
WITH tagged AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time) AS bucket, user_id, action FROM feed_actions WHERE time < TIMESTAMPTZ '2025-04-07 00:00:00+00'
  UNION ALL
  SELECT time_bucket(INTERVAL 15 MINUTE, time), user_id, 'msg' FROM message_actions WHERE time < TIMESTAMPTZ '2025-04-07 00:00:00+00'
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
), long AS (
  SELECT bucket, 'views' AS metric, CAST(views AS DOUBLE) AS value FROM series
  UNION ALL SELECT bucket, 'likes', CAST(likes AS DOUBLE) FROM series
  UNION ALL SELECT bucket, 'ctr', ctr FROM series
  UNION ALL SELECT bucket, 'msg_users', CAST(msg_users AS DOUBLE) FROM series
  UNION ALL SELECT bucket, 'feed_only_users', CAST(feed_only_users AS DOUBLE) FROM series
), stats AS (
  SELECT bucket, metric, value,
         count(value) OVER w AS n, avg(value) OVER w AS mean, stddev_samp(value) OVER w AS sd
  FROM long
  WINDOW w AS (PARTITION BY metric ORDER BY bucket
               RANGE BETWEEN INTERVAL 225 MINUTE PRECEDING AND INTERVAL 15 MINUTE PRECEDING)
), bounds AS (
  SELECT bucket, metric, value,
         CASE WHEN n >= 2 THEN mean - 3 * sd END AS lower, CASE WHEN n >= 2 THEN mean + 3 * sd END AS upper
  FROM stats
), fired AS (
  SELECT *, CASE WHEN value > upper + 1e-9 * greatest(abs(upper), 1) THEN 'up' ELSE 'down' END AS direction
  FROM bounds
  WHERE value IS NOT NULL AND lower IS NOT NULL AND upper IS NOT NULL
    AND (value > upper + 1e-9 * greatest(abs(upper), 1) OR value < lower - 1e-9 * greatest(abs(lower), 1))
), scored AS (
  SELECT bucket, metric, value, lower, upper, direction,
         round_even(abs(value - CASE WHEN direction = 'up' THEN upper ELSE lower END)
                    / NULLIF(abs(CASE WHEN direction = 'up' THEN upper ELSE lower END), 0) * 100, 2) AS deviation_pct
  FROM fired
)
SELECT * FROM scored
