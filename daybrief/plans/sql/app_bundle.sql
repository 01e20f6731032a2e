SELECT DATE '2024-01-31' AS as_of, 'app' AS report, *
FROM (
    SELECT 1 AS seq, date, prev_date, text FROM {{feed_digest}}
    UNION ALL BY NAME
    SELECT 2 AS seq, date, prev_date, text FROM {{messenger_digest}}
    UNION ALL BY NAME
    SELECT 3 AS seq, * FROM {{feed_chart_series}}
    UNION ALL BY NAME
    SELECT 4 AS seq, * FROM {{messenger_chart_series}}
)
