WITH users AS (
    SELECT date, user_id, count(*) AS events FROM {{feed_events}} GROUP BY ALL
), medians AS (
    SELECT date, list_sort(list(events))[(count(*) + 1) // 2] AS median_rows
    FROM users
    GROUP BY date
), judged AS (
    SELECT *, events > 10 * median_rows AS heavy
    FROM {{feed_events}}
    JOIN users USING (date, user_id)
    JOIN medians USING (date)
)
SELECT date, median_rows, count(DISTINCT user_id) FILTER (heavy) AS heavy_users,
       count(*) FILTER (heavy) AS heavy_rows, count(DISTINCT user_id) FILTER (NOT heavy) AS dau,
       count(*) FILTER (NOT heavy AND action = 'view') AS views,
       count(*) FILTER (NOT heavy AND action = 'like') AS likes, likes / nullif(views, 0) AS ctr
FROM judged
GROUP BY date, median_rows
