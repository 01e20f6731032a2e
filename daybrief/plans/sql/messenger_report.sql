SELECT *, round_even(100 * android_users / dau * 100, 0) / 100 AS android_users_p,
       round_even(100 * ios_users / dau * 100, 0) / 100 AS ios_users_p
FROM {{daily_senders}}
WHERE date IN {{report_days}}
ORDER BY date DESC
