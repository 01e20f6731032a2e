WITH figures AS (
    SELECT date, lag(date) OVER days AS prev_date, dau, round_even(ctr * 10000, 0) / 10000 AS rate,
           round_even(100 * (100 * (dau / lag(dau) OVER days - 1)), 0)::BIGINT / 100 AS growth
    FROM {{daily_engagement}}
    WINDOW days AS (ORDER BY date)
)
SELECT date,
       concat(date, ': ', dau, ' users, growth ', coalesce(printf('%.2f%%', growth), 'n/a'),
              ' since ', coalesce(prev_date::TEXT, 'n/a'),
              ', CTR ', coalesce(printf('%.4f', rate), 'n/a')) AS text
FROM figures
