-- Repeated rows and doubtful attributes per log and day.
WITH logs AS (
  SELECT 'feed' AS log, user_id, post_id AS other, action, time, gender, age, city, os, source, exp_group FROM feed_actions
  UNION ALL SELECT 'messenger', user_id, receiver_id, NULL, time, gender, age, city, os, source, NULL FROM message_actions
), counted AS (
  SELECT *, count(*) AS n FROM logs GROUP BY ALL
)
SELECT log, CAST(time AS DATE) AS event_date, CAST(sum(n) AS BIGINT) AS stored_rows, CAST(sum(n - 1) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE os IS NULL) AS missing_os, count(*) FILTER (WHERE city IS NULL) AS missing_city,
       count(*) FILTER (WHERE age IS NULL OR age <= 0 OR age > 200) AS odd_age
FROM counted GROUP BY 1, 2
