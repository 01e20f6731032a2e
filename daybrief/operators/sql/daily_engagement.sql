SELECT date, count(DISTINCT user_id) AS dau,
       count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'like') AS likes,
       likes / nullif(views, 0) AS ctr
FROM {{feed_events}}
GROUP BY date
