-- Each OS, source and city's users on 2025-04-02 against its mean of the seven days before.
WITH rows AS (SELECT * FROM feed_actions
              WHERE CAST(time AS DATE) >= DATE '2025-03-26' AND CAST(time AS DATE) <= DATE '2025-04-02'),
seg AS (
  SELECT 'os' AS dimension, coalesce(os, 'unknown') AS value, CAST(time AS DATE) AS d, user_id FROM rows
  UNION ALL SELECT 'source', coalesce(source, 'unknown'), CAST(time AS DATE), user_id FROM rows
  UNION ALL SELECT 'city', coalesce(city, 'unknown'), CAST(time AS DATE), user_id FROM rows
), daily AS (SELECT dimension, value, d, count(DISTINCT user_id) AS users FROM seg GROUP BY 1, 2, 3)
SELECT dimension, value, CAST(sum(CASE WHEN d = DATE '2025-04-02' THEN users ELSE 0 END) AS BIGINT) AS users,
       sum(CASE WHEN d < DATE '2025-04-02' THEN users ELSE 0 END) / 7.0 AS baseline,
       CAST(sum(CASE WHEN d = DATE '2025-04-02' THEN users ELSE 0 END) AS DOUBLE)
         / NULLIF(sum(CASE WHEN d < DATE '2025-04-02' THEN users ELSE 0 END) / 7.0, 0) AS ratio
FROM daily GROUP BY 1, 2
