WITH figures AS (
    SELECT date, lag(date) OVER days AS prev_date, dau, messages,
           round_even(100 * (100 * (dau / lag(dau) OVER days - 1)), 0) / 100 AS dau_growth_pct,
           round_even(100 * (100 * (messages / lag(messages) OVER days - 1)), 0) / 100
               AS messages_growth_pct,
           ios_users_p, android_users_p
    FROM {{messenger_report}}
    WINDOW days AS (ORDER BY date)
    QUALIFY date = max(date) OVER ()
)
SELECT *, concat_ws(
    chr(10),
    concat('Messenger on ', date, ', compared with ', coalesce(prev_date::TEXT, 'n/a')),
    concat('Senders: ', dau, ', change ', coalesce(printf('%.2f%%', dau_growth_pct), 'n/a')),
    printf('  %.2f%% on iOS and %.2f%% on Android', ios_users_p, android_users_p),
    concat('Messages: ', messages,
           ', change ', coalesce(printf('%.2f%%', messages_growth_pct), 'n/a'))
).replace('-0.00%', '0.00%') AS text
FROM figures
