-- Every stored feed row.
SELECT user_id, post_id, action, time, gender, age, city, os, source, exp_group FROM feed_actions
