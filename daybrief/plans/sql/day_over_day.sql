WITH series AS (
    SELECT 'feed' AS service, unnest(['dau', 'views', 'likes', 'ctr']) AS metric, date,
           unnest([dau, views, likes, ctr]) AS value
    FROM {{daily_engagement}}
    UNION ALL
    SELECT 'messenger', unnest(['dau', 'messages']), date, unnest([dau, messages])
    FROM {{daily_senders}}
)
SELECT now.*, lag(now.date) OVER days AS prev_date,
       round_even(100 * (100 * (now.value / nullif(lag(now.value) OVER days, 0) - 1)), 0) / 100
           AS growth_pct,
       round_even(100 * (100 * (now.value / nullif(week.value, 0) - 1)), 0) / 100 AS week_growth_pct
FROM series AS now
LEFT JOIN series AS week
    ON week.service = now.service AND week.metric = now.metric AND week.date = now.date - 7
WINDOW days AS (PARTITION BY now.service, now.metric ORDER BY now.date)
