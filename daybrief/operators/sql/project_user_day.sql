SELECT date, user_id FROM {{feed_events}}
