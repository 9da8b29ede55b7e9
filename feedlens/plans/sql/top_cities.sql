-- The five cities with the most distinct users on 2025-04-06; ties by smaller city.
SELECT city, count(DISTINCT user_id) AS users
FROM feed_actions WHERE CAST(time AS DATE) = DATE '2025-04-06' AND city IS NOT NULL
GROUP BY city ORDER BY users DESC, city LIMIT 5
