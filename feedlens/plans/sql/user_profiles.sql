-- Distinct attribute tuples per actor or sender, with the last time each was seen.
SELECT user_id, age, gender, os, max(time) AS last_seen
FROM (SELECT user_id, age, gender, os, time FROM feed_actions
      UNION ALL SELECT user_id, age, gender, os, time FROM message_actions)
GROUP BY user_id, age, gender, os
