SELECT date, count(*) AS active_users
FROM {{same_day_overlap}}
WHERE date IN {{report_days}}
GROUP BY date
ORDER BY date DESC
