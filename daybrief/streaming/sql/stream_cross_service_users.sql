SELECT date, count(*) AS active_users FROM {{same_day_overlap}} GROUP BY date
