WITH amounts AS (
    SELECT date, unnest(['views', 'likes']) AS metric,
           unnest([count(*) FILTER (action = 'view'), count(*) FILTER (action = 'like')]) AS amount
    FROM {{feed_events}}
    GROUP BY date, user_id
    UNION ALL
    SELECT date, 'messages', count(*) FROM {{message_events}} GROUP BY date, user_id
), sorted AS (
    SELECT date, metric, count(*) AS users, avg(amount) AS mean, list_sort(list(amount)) AS ranked
    FROM amounts
    GROUP BY ALL
)
SELECT date, metric, users, mean, ranked[(50 * users + 99) // 100] AS p50,
       ranked[(90 * users + 99) // 100] AS p90, ranked[(99 * users + 99) // 100] AS p99,
       ranked[users] AS maximum
FROM sorted
