SELECT user_id, source, min(date) AS start_date FROM {{feed_events}} GROUP BY ALL
