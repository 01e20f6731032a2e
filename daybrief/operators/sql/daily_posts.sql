SELECT date, count(DISTINCT post_id) AS posts FROM {{feed_events}} GROUP BY date
