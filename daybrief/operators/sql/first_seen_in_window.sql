SELECT * FROM {{first_seen}} WHERE start_date IN {{report_days}}
