WITH expected AS (
    SELECT report, unnest(generate_series(min(as_of), max(as_of), INTERVAL 1 DAY))::DATE AS as_of
    FROM report_runs
    GROUP BY report
), missed AS (
    SELECT * FROM expected EXCEPT SELECT report, as_of FROM report_runs WHERE outcome = 'success'
)
SELECT report, as_of, date, dau, views, likes, ctr,
       if(report = 'app', coalesce(messages, 0), NULL) AS messages
FROM {{daily_engagement}}
LEFT JOIN {{daily_messages}} USING (date)
JOIN missed ON date BETWEEN as_of - 7 AND as_of - 1
