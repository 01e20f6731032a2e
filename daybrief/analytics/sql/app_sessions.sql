WITH paused AS (
    SELECT *,
           time > lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTE AS opens
    FROM {{app_events}}
), numbered AS (
    SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY user_id ORDER BY time) AS visit FROM paused
)
SELECT user_id, min(time) AS session_start, max(time) AS session_end,
       count(*) FILTER (service = 'feed') AS feed_rows,
       count(*) FILTER (service = 'messenger') AS messages
FROM numbered
GROUP BY user_id, visit
