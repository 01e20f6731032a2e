SELECT 'basic' AS layout, date, prev_date, text FROM {{basic_digest}}
UNION ALL
SELECT 'feed', date, prev_date, text FROM {{feed_digest}}
UNION ALL
SELECT 'messenger', date, prev_date, text FROM {{messenger_digest}}
