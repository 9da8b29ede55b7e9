-- Users whose first day in a product (through 2025-04-07) is on or after 2025-03-10.
WITH acts AS (
  SELECT 'feed' AS product, user_id, time FROM feed_actions WHERE CAST(time AS DATE) <= DATE '2025-04-07'
  UNION ALL
  SELECT 'messenger', user_id, time FROM message_actions WHERE CAST(time AS DATE) <= DATE '2025-04-07'
), first AS (
  SELECT product, user_id, CAST(min(time) AS DATE) AS start_date FROM acts GROUP BY 1, 2
)
SELECT start_date, product, count(*) AS users
FROM first WHERE start_date >= DATE '2025-03-10'
GROUP BY 1, 2 ORDER BY 1, 2
