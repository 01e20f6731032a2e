SELECT DATE '2024-01-31' AS as_of, 'feed' AS report, *
FROM (
    SELECT 1 AS seq, date, prev_date, text FROM {{basic_digest}}
    UNION ALL BY NAME
    SELECT 2 AS seq, * FROM {{basic_chart_series}}
)
