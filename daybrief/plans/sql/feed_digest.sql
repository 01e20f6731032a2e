WITH days AS (
    SELECT today.*, lag(today) OVER (ORDER BY date) AS prior FROM {{feed_report}} AS today
), figures AS (
    SELECT date, prior.date AS prev_date, dau, posts, likes, views,
           round_even(days.ctr * 10000, 0) / 10000 AS ctr, new_users,
           round_even(100 * (100 * (dau / prior.dau - 1)), 0) / 100 AS dau_growth_pct,
           round_even(100 * (100 * (posts / nullif(prior.posts, 0) - 1)), 0) / 100
               AS posts_growth_pct,
           round_even(100 * (100 * (likes / nullif(prior.likes, 0) - 1)), 0) / 100
               AS likes_growth_pct,
           round_even(100 * (100 * (views / nullif(prior.views, 0) - 1)), 0) / 100
               AS views_growth_pct,
           round_even(100 * (100 * (days.ctr / nullif(prior.ctr, 0) - 1)), 0) / 100
               AS ctr_growth_pct,
           round_even(100 * (100 * (new_users / prior.new_users - 1)), 0) / 100
               AS new_users_growth_pct,
           ios_users_p, android_users_p, ads_traffic_p, organic_traffic_p
    FROM days
    QUALIFY date = max(date) OVER ()
)
SELECT *, concat_ws(
    chr(10),
    concat('Feed on ', date, ', compared with ', coalesce(prev_date::TEXT, 'n/a')),
    concat('Active users: ', dau, ', change ', coalesce(printf('%.2f%%', dau_growth_pct), 'n/a')),
    printf('  %.2f%% on iOS and %.2f%% on Android', ios_users_p, android_users_p),
    concat('Posts seen: ', posts, ', change ', coalesce(printf('%.2f%%', posts_growth_pct), 'n/a')),
    concat('Likes: ', likes, ', change ', coalesce(printf('%.2f%%', likes_growth_pct), 'n/a')),
    concat('Views: ', views, ', change ', coalesce(printf('%.2f%%', views_growth_pct), 'n/a')),
    concat('CTR: ', coalesce(printf('%.4f', ctr), 'n/a'),
           ', change ', coalesce(printf('%.2f%%', ctr_growth_pct), 'n/a')),
    concat('New users: ', new_users,
           ', change ', coalesce(printf('%.2f%%', new_users_growth_pct), 'n/a')),
    printf('  %.2f%% from ads and %.2f%% organic', ads_traffic_p, organic_traffic_p)
).replace('-0.00%', '0.00%') AS text
FROM figures
