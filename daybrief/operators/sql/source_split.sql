SELECT * FROM {{daily_arrivals}} WHERE date IN {{report_days}}
