-- Sessions of both logs: a pause of more than 30 minutes starts a new one.
WITH acts AS (
  SELECT user_id, time, 1 AS feed FROM feed_actions UNION ALL SELECT user_id, time, 0 FROM message_actions
), marked AS (
  SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY user_id ORDER BY time) <= INTERVAL 30 MINUTES THEN 0 ELSE 1 END AS starts
  FROM acts
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY time ROWS UNBOUNDED PRECEDING) AS session FROM marked
), sessions AS (
  SELECT user_id, CAST(min(time) AS DATE) AS event_date, count(*) AS actions, min(feed) <> max(feed) AS mixed,
         (epoch_us(max(time)) - epoch_us(min(time))) / 60e6 AS minutes
  FROM numbered GROUP BY user_id, session
)
SELECT event_date, count(*) AS sessions, count(DISTINCT user_id) AS users, CAST(sum(actions) AS BIGINT) AS actions,
       count(*) FILTER (WHERE mixed) AS mixed, avg(minutes) AS mean_minutes, quantile_cont(minutes, 0.9) AS p90_minutes
FROM sessions GROUP BY event_date
