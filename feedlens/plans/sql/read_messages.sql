-- Every stored message row.
SELECT user_id, receiver_id, time, gender, age, city, os, source FROM message_actions
