WITH aged AS (
    SELECT *, min(time) OVER (PARTITION BY post_id) AS born
    FROM {{feed_events}}
    WHERE post_id IS NOT NULL
)
SELECT post_id, min(time) AS first_time, max(time) AS last_time,
       count(*) FILTER (action = 'view') AS views,
       count(DISTINCT user_id) FILTER (action = 'view') AS viewers,
       count(*) FILTER (action = 'like') AS likes,
       count(*) FILTER (action = 'view' AND time < born + INTERVAL 24 HOUR) AS first_day_views,
       list_sort(list(time) FILTER (action = 'view'))[(views + 1) // 2] AS half_views_time
FROM aged
GROUP BY post_id
