SELECT date, round_even(daily.ctr * 10000, 0) / 10000 AS ctr,
       round_even(100 * likes / nullif(views, 0) * 100, 0) / 100 AS ctr_p,
       round_even(views / dau, 0) AS views_per_user
FROM {{daily_engagement}} AS daily
