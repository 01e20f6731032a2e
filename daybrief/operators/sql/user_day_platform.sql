SELECT date, user_id, max(os) AS os, count(*) AS events FROM {{feed_events}} GROUP BY ALL
