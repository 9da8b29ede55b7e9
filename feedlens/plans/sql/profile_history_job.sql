-- Periods in which each user had the same OS, gender and age, over both logs.
WITH seen AS (
  SELECT user_id, time, os, gender, age FROM feed_actions
  UNION ALL SELECT user_id, time, os, gender, age FROM message_actions
), one AS (
  SELECT * FROM seen
  QUALIFY row_number() OVER (PARTITION BY user_id, time ORDER BY os NULLS FIRST, gender NULLS FIRST, age NULLS FIRST) = 1
), starts AS (
  SELECT * FROM one
  WINDOW w AS (PARTITION BY user_id ORDER BY time)
  QUALIFY row_number() OVER w = 1 OR os IS DISTINCT FROM lag(os) OVER w OR gender IS DISTINCT FROM lag(gender) OVER w
       OR age IS DISTINCT FROM lag(age) OVER w
)
SELECT user_id, os, gender, age, time AS valid_from, lead(time) OVER (PARTITION BY user_id ORDER BY time) AS valid_to
FROM starts
