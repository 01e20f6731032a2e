WITH points AS (
    SELECT 3 AS seq, date, metric, value FROM {{feed_chart_series}}
    UNION ALL
    SELECT 4, date, metric, value FROM {{messenger_chart_series}}
)
SELECT *, NULL::DOUBLE AS growth_pct FROM points
UNION ALL
SELECT seq - 2, date, metric, value,
       round_even(100 * (100 * (value / nullif(lag(value) OVER days, 0) - 1)), 0) / 100
FROM points
WHERE metric IN ('dau', 'posts', 'likes', 'views', 'ctr', 'new_users', 'messages')
WINDOW days AS (PARTITION BY seq, metric ORDER BY date)
QUALIFY date = max(date) OVER (PARTITION BY seq)
