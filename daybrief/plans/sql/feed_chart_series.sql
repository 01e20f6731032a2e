WITH points AS (
    SELECT date,
           unnest(['dau', 'posts', 'views', 'likes', 'ctr', 'ios_users', 'android_users',
                   'new_users', 'ads_traffic', 'organic_traffic']) AS metric,
           unnest([dau, posts, views, likes, ctr, ios_users, android_users,
                   new_users, ads_traffic, organic_traffic]) AS value
    FROM {{feed_report}}
)
SELECT date, metric,
       CASE WHEN metric IN ('ios_users', 'android_users') THEN 'platform'
            WHEN metric IN ('ads_traffic', 'organic_traffic') THEN 'source'
            ELSE metric END AS panel,
       if(panel = metric, 'line', 'bar') AS mark, value,
       if(mark = 'bar', value::BIGINT, NULL) AS label,
       min(date) OVER () AS x_min, max(date) OVER () AS x_max
FROM points
