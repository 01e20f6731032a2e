WITH placed AS (SELECT *, unnest(['week', 'month']) AS period FROM {{app_events}})
SELECT period, date_trunc(period, date)::DATE AS period_start, count(DISTINCT date) AS days,
       count(DISTINCT user_id) FILTER (service = 'feed') AS feed_users,
       count(DISTINCT user_id) FILTER (service = 'messenger') AS messenger_users,
       count(DISTINCT user_id) AS app_users, count(DISTINCT post_id) AS posts,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       count(*) FILTER (service = 'messenger') AS messages, likes / nullif(views, 0) AS ctr,
       count(DISTINCT (date, user_id)) / days AS avg_dau
FROM placed
GROUP BY period, period_start
