-- The ten posts with the most likes on 2025-04-06; ties by smaller post_id.
SELECT post_id, count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views, count(*) AS events
FROM feed_actions WHERE CAST(time AS DATE) = DATE '2025-04-06'
GROUP BY post_id ORDER BY likes DESC, post_id LIMIT 10
