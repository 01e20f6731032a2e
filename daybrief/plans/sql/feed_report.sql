SELECT *
FROM {{feed_report_history}}
WHERE new_users > 0 AND date IN {{report_days}}
ORDER BY date DESC
