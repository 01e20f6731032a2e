WITH users AS (
    SELECT date, user_id, list_sort(list(DISTINCT service)) AS used FROM {{app_events}} GROUP BY ALL
)
SELECT date, count(*) AS app_dau, count(*) FILTER (used = ['feed']) AS feed_only,
       count(*) FILTER (used = ['messenger']) AS messenger_only,
       count(*) FILTER (len(used) = 2) AS both_services,
       round_even(100 * both_services / app_dau * 100, 0) / 100 AS both_services_p
FROM users
GROUP BY date
