SELECT date, count(*) AS messages FROM {{message_events}} GROUP BY date
