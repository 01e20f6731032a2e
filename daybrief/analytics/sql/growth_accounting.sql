WITH visits AS (
    SELECT DISTINCT user_id, date_trunc('week', date)::DATE AS week FROM {{app_events}}
), calendar AS (
    SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week_start
    FROM visits
), standings AS (
    SELECT week_start, joined = week_start AS is_new, week_start IN weeks AS is_active,
           (week_start - 7) IN weeks AS was_active
    FROM calendar
    JOIN (SELECT min(week) AS joined, list(week) AS weeks FROM visits GROUP BY user_id)
        ON joined <= week_start
)
SELECT week_start, count(*) FILTER (is_active) AS active_users,
       count(*) FILTER (is_new) AS new_users,
       count(*) FILTER (is_active AND was_active) AS retained_users,
       count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS returned_users,
       count(*) FILTER (was_active AND NOT is_active) AS lost_users
FROM standings
GROUP BY week_start
