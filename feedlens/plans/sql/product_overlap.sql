-- Daily users of the feed only, the messenger only (senders), and both.
WITH a AS (
  SELECT CAST(time AS DATE) AS d, user_id, 1 AS f, 0 AS m FROM feed_actions
  UNION ALL SELECT CAST(time AS DATE), user_id, 0, 1 FROM message_actions
), u AS (SELECT d, user_id, max(f) AS f, max(m) AS m FROM a GROUP BY 1, 2)
SELECT d AS event_date, count(*) FILTER (WHERE f = 1 AND m = 0) AS feed_only,
       count(*) FILTER (WHERE f = 0 AND m = 1) AS messenger_only, count(*) FILTER (WHERE f = 1 AND m = 1) AS both
FROM u GROUP BY 1 ORDER BY 1
