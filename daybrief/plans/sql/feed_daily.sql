SELECT * FROM {{daily_engagement}} WHERE date IN {{report_days}} ORDER BY date DESC
