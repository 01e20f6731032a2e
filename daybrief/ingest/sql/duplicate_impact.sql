WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, post_id, action, time, os, source) AS copy
    FROM {{feed_events}}
)
SELECT date, count(*) FILTER (copy > 1) AS removed,
       count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'view' AND copy = 1) AS unique_views,
       count(*) FILTER (action = 'like') AS likes,
       count(*) FILTER (action = 'like' AND copy = 1) AS unique_likes,
       likes / nullif(views, 0) AS ctr, unique_likes / nullif(unique_views, 0) AS unique_ctr
FROM numbered
GROUP BY date
