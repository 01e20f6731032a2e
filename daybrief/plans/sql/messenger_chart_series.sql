WITH points AS (
    SELECT date, unnest(['dau', 'messages', 'ios_users', 'android_users']) AS metric,
           unnest([dau, messages, ios_users, android_users]) AS amount
    FROM {{messenger_report}}
    UNION ALL
    SELECT date, 'active_users', active_users FROM {{cross_service_users}}
)
SELECT date, metric, if(metric IN ('ios_users', 'android_users'), 'platform', metric) AS panel,
       if(metric IN ('dau', 'active_users'), 'line', 'bar') AS mark, amount::DOUBLE AS value,
       if(mark = 'bar', amount, NULL) AS label,
       min(date) OVER () AS x_min, max(date) OVER () AS x_max
FROM points
