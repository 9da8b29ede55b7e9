WITH active AS (
    SELECT 'feed' AS product, user_id, CAST(time AS DATE) AS day FROM feed_actions
    UNION SELECT 'messenger', user_id, CAST(time AS DATE) FROM message_actions
    UNION SELECT 'any', user_id, CAST(time AS DATE) FROM feed_actions
    UNION SELECT 'any', user_id, CAST(time AS DATE) FROM message_actions
), days AS (
    SELECT DISTINCT product, day FROM active WHERE user_id IS NOT NULL AND day IS NOT NULL
), counts AS (
    SELECT d.day AS event_date, d.product,
           count(DISTINCT a.user_id) FILTER (WHERE a.day = d.day) AS dau,
           count(DISTINCT a.user_id) FILTER (WHERE a.day > d.day - 7) AS wau,
           count(DISTINCT a.user_id) AS mau
    FROM days d JOIN active a ON a.product = d.product AND a.day BETWEEN d.day - 27 AND d.day
    GROUP BY ALL
)
SELECT *, dau / mau AS stickiness FROM counts
