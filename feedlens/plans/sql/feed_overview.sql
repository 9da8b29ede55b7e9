-- Feed likes, views, CTR and distinct users per Monday week.
SELECT CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS period,
       count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr,
       count(DISTINCT user_id) AS users
FROM feed_actions GROUP BY 1 ORDER BY 1
