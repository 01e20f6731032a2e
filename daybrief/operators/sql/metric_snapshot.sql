WITH series AS (
    SELECT date, unnest(['dau', 'views', 'likes', 'ctr']) AS metric,
           unnest([dau, views, likes, ctr]) AS exact
    FROM {{feed_daily}}
)
SELECT date, lag(date) OVER days AS prev_date, metric,
       round_even(exact * 10000, 0) / 10000 AS value,
       round_even(100 * (100 * (exact / nullif(lag(exact) OVER days, 0) - 1)), 0) / 100
           AS growth_pct
FROM series
WINDOW days AS (PARTITION BY metric ORDER BY date)
QUALIFY date = max(date) OVER ()
