SELECT date, user_id, post_id, action, time, os, source
FROM {{feed_events}}
WHERE date IN {{report_days}}
