WITH first_rows AS (
    SELECT * FROM {{feed_events}} QUALIFY time = min(time) OVER (PARTITION BY user_id)
), first_feed AS (
    SELECT user_id, time AS feed_time,
           CASE WHEN bool_or(source = 'ads') THEN 'ads'
                WHEN bool_or(source = 'organic') THEN 'organic'
                ELSE 'other' END AS came_by
    FROM first_rows
    GROUP BY ALL
), users AS (
    SELECT user_id, min(time) AS first_time FROM {{app_events}} GROUP BY ALL
), daily AS (
    SELECT first_time::DATE AS date, coalesce(came_by, 'none') AS channel, count(*) AS new_users,
           count(*) FILTER (first_time IS DISTINCT FROM feed_time) AS messenger_first
    FROM users
    LEFT JOIN first_feed USING (user_id)
    GROUP BY ALL
)
SELECT *, (sum(new_users) OVER (PARTITION BY channel ORDER BY date))::BIGINT AS total_users
FROM daily
