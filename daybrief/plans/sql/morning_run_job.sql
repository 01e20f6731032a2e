WITH mornings AS (SELECT DATE '2024-01-29' + unnest([0, 1, 2]) AS as_of),
feed AS (
    SELECT as_of, user_id, action, source, time::DATE AS date
    FROM feed_actions JOIN mornings ON loaded_at <= as_of + INTERVAL 11 HOUR
    WHERE user_id IS NOT NULL AND time IS NOT NULL
), sent AS (
    SELECT as_of, user_id, time::DATE AS date
    FROM message_actions JOIN mornings ON loaded_at <= as_of + INTERVAL 11 HOUR
    WHERE user_id IS NOT NULL AND time IS NOT NULL
), engagement AS (
    SELECT as_of, date, count(DISTINCT user_id) AS feed_dau,
           count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes
    FROM feed GROUP BY ALL
), arrivals AS (
    SELECT as_of, date, count(DISTINCT user_id) AS new_users
    FROM (SELECT as_of, user_id, min(date) AS date FROM feed GROUP BY as_of, user_id, source)
    GROUP BY ALL
), senders AS (
    SELECT as_of, date, count(DISTINCT user_id) AS messenger_dau, count(*) AS messages
    FROM sent GROUP BY ALL
), both_services AS (
    SELECT as_of, date, count(DISTINCT user_id) AS active_users
    FROM sent SEMI JOIN feed USING (as_of, date, user_id) GROUP BY ALL
)
SELECT as_of, date, feed_dau, views, likes, new_users, messenger_dau, messages, active_users
FROM (FROM engagement JOIN arrivals USING (as_of, date))
FULL JOIN (FROM senders LEFT JOIN both_services USING (as_of, date)) USING (as_of, date)
WHERE date BETWEEN as_of - 7 AND as_of - 1
