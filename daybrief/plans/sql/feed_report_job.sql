SELECT 1 AS seq, date, metric, value, prev_date, growth_pct FROM {{metric_snapshot}}
UNION ALL
SELECT 2, date, metric, value, NULL, NULL FROM {{basic_chart_series}}
