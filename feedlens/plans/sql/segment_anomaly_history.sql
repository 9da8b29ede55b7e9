-- Alerts on each OS and traffic source's own 15-minute views, likes and CTR.
WITH seg AS (
  SELECT 'os' AS dimension, coalesce(os, 'unknown') AS value, time, action FROM feed_actions
  UNION ALL SELECT 'source', coalesce(source, 'unknown'), time, action FROM feed_actions
), series AS (
  SELECT dimension, value, time_bucket(INTERVAL 15 MINUTE, time) AS bucket,
         count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
  FROM seg GROUP BY 1, 2, 3
), long AS (
  SELECT dimension, value, bucket, 'views' AS metric, CAST(views AS DOUBLE) AS v FROM series
  UNION ALL SELECT dimension, value, bucket, 'likes', CAST(likes AS DOUBLE) FROM series
  UNION ALL SELECT dimension, value, bucket, 'ctr', CAST(likes AS DOUBLE) / NULLIF(views, 0) FROM series
), stats AS (
  SELECT *, count(v) OVER w AS n, avg(v) OVER w AS mean, stddev_samp(v) OVER w AS sd FROM long
  WINDOW w AS (PARTITION BY dimension, value, metric ORDER BY bucket
               RANGE BETWEEN INTERVAL 225 MINUTE PRECEDING AND INTERVAL 15 MINUTE PRECEDING)
), b AS (
  SELECT dimension, value, bucket, metric, v,
         CASE WHEN n >= 2 THEN mean - 3 * sd END AS lower, CASE WHEN n >= 2 THEN mean + 3 * sd END AS upper
  FROM stats
), fired AS (
  SELECT *, CASE WHEN v > upper + 1e-9 * greatest(abs(upper), 1) THEN 'up' ELSE 'down' END AS direction FROM b
  WHERE v IS NOT NULL AND lower IS NOT NULL AND upper IS NOT NULL
    AND (v > upper + 1e-9 * greatest(abs(upper), 1) OR v < lower - 1e-9 * greatest(abs(lower), 1))
)
SELECT dimension, value, bucket, metric, v AS metric_value, lower, upper, direction,
       round_even(abs(v - CASE WHEN direction = 'up' THEN upper ELSE lower END)
                  / NULLIF(abs(CASE WHEN direction = 'up' THEN upper ELSE lower END), 0) * 100, 2) AS deviation_pct
FROM fired
