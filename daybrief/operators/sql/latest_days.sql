SELECT * FROM {{daily_engagement}} ORDER BY date DESC LIMIT 2
