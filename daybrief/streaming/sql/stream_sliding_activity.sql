WITH placed AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, time) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start,
           platform, action
    FROM {{append_columns}}
)
SELECT window_start, platform, count(*) AS actions, count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'like') AS likes, likes / nullif(views, 0) AS ctr
FROM placed
GROUP BY window_start, platform
