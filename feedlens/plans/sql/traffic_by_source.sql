-- Daily distinct users per product and source, for (day, source) present in both products.
WITH f AS (
  SELECT CAST(time AS DATE) AS event_date, source, count(DISTINCT user_id) AS n FROM feed_actions
  WHERE CAST(time AS DATE) >= DATE '2025-03-10' AND CAST(time AS DATE) < DATE '2025-04-07'
    AND source IN ('ads', 'organic') GROUP BY 1, 2
), m AS (
  SELECT CAST(time AS DATE) AS event_date, source, count(DISTINCT user_id) AS n FROM message_actions
  WHERE CAST(time AS DATE) >= DATE '2025-03-10' AND CAST(time AS DATE) < DATE '2025-04-07'
    AND source IN ('ads', 'organic') GROUP BY 1, 2
)
SELECT f.event_date,
       CAST(sum(CASE WHEN f.source = 'ads' THEN m.n ELSE 0 END) AS BIGINT) AS msg_ads,
       CAST(sum(CASE WHEN f.source = 'organic' THEN m.n ELSE 0 END) AS BIGINT) AS msg_organic,
       CAST(sum(CASE WHEN f.source = 'ads' THEN f.n ELSE 0 END) AS BIGINT) AS feed_ads,
       CAST(sum(CASE WHEN f.source = 'organic' THEN f.n ELSE 0 END) AS BIGINT) AS feed_organic
FROM f JOIN m ON f.event_date = m.event_date AND f.source = m.source
GROUP BY 1 ORDER BY 1
