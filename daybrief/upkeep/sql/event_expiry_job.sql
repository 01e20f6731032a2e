WITH user_days AS (
    SELECT date, user_id, count(*) AS events, count(*) FILTER (service = 'feed') AS feed_rows,
           count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
           max(os) FILTER (service = 'feed') AS os
    FROM {{app_events}} GROUP BY ALL
), seen_posts AS (
    SELECT date, count(DISTINCT post_id) AS posts FROM {{feed_events}} GROUP BY ALL
), arrivals AS (
    SELECT start_date AS date, count(DISTINCT user_id) AS new_users FROM {{first_seen}} GROUP BY ALL
)
SELECT date, if(date >= DATE '2024-01-24', sum(events), 0)::BIGINT AS raw_rows,
       count(*) FILTER (feed_rows > 0) AS feed_dau, coalesce(any_value(posts), 0) AS posts,
       sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
       count(*) FILTER (os = 'iOS') AS ios_users, count(*) FILTER (os = 'Android') AS android_users,
       coalesce(any_value(new_users), 0) AS new_users,
       count(*) FILTER (events > feed_rows) AS messenger_dau,
       sum(events - feed_rows)::BIGINT AS messages,
       count(*) FILTER (feed_rows > 0 AND events > feed_rows) AS active_users
FROM user_days LEFT JOIN seen_posts USING (date) LEFT JOIN arrivals USING (date)
GROUP BY date
