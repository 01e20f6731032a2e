SELECT 'basic' AS layout, * FROM {{basic_chart_series}}
UNION ALL
SELECT 'feed', * FROM {{feed_chart_series}}
UNION ALL
SELECT 'messenger', * FROM {{messenger_chart_series}}
