WITH zoned AS (
    SELECT unnest(['UTC', 'Asia/Kolkata', 'America/Los_Angeles']) AS zone, user_id, action, time
    FROM {{feed_events}}
), dated AS (
    SELECT *, timezone(zone, timezone('UTC', time))::DATE AS date FROM zoned
)
SELECT zone, date, count(DISTINCT user_id) AS dau, count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'like') AS likes, likes / nullif(views, 0) AS ctr
FROM dated
WHERE date IN {{report_days}}
GROUP BY zone, date
