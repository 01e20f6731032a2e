WITH points AS (
    SELECT date, unnest(['dau', 'views', 'likes', 'ctr']) AS metric,
           unnest([dau, views, likes, ctr]) AS value
    FROM {{feed_daily}}
)
SELECT date, metric, metric AS panel, 'line' AS mark, value, NULL::BIGINT AS label,
       min(date) OVER () AS x_min, max(date) OVER () AS x_max
FROM points
