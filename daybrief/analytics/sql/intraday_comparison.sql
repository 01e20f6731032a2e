WITH slots AS (
    SELECT service, time_bucket(INTERVAL 15 MINUTE, time) AS slot_start,
           count(DISTINCT user_id) AS users, count(*) AS events
    FROM {{app_events}}
    GROUP BY ALL
)
SELECT now.*, coalesce(day.users, 0) AS users_day_before,
       coalesce(week.users, 0) AS users_week_before
FROM slots AS now
LEFT JOIN slots AS day
    ON day.service = now.service AND day.slot_start = now.slot_start - INTERVAL 1 DAY
LEFT JOIN slots AS week
    ON week.service = now.service AND week.slot_start = now.slot_start - INTERVAL 7 DAY
