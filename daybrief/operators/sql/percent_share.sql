SELECT date, dau, ios_users, android_users,
       round_even(100 * ios_users / dau * 100, 0) / 100 AS ios_users_p,
       round_even(100 * android_users / dau * 100, 0) / 100 AS android_users_p
FROM {{daily_engagement}}
JOIN {{platform_split}} USING (date)
