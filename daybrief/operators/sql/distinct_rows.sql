SELECT DISTINCT user_id, source, date FROM {{feed_events}}
