SELECT ts::DATE AS date, count(DISTINCT user_id) AS dau,
       count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'click') AS likes, likes / nullif(views, 0) AS ctr
FROM events
WHERE user_id IS NOT NULL AND ts::DATE IN {{report_days}}
GROUP BY ts::DATE
