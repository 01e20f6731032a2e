WITH lines AS (
    SELECT date, prev_date, place,
           concat(title, ': ', coalesce(printf(pattern, value), 'n/a'),
                  ', change ', coalesce(printf('%.2f%%', growth_pct), 'n/a')) AS line
    FROM {{metric_snapshot}}
    JOIN (VALUES (1, 'dau', 'Active users', '%.0f'), (2, 'likes', 'Likes', '%.0f'),
                 (3, 'views', 'Views', '%.0f'), (4, 'ctr', 'CTR', '%.4f'))
        AS wording(place, metric, title, pattern) USING (metric)
)
SELECT date, prev_date,
       concat('Feed on ', date, ', compared with ', coalesce(prev_date::TEXT, 'n/a'), chr(10),
              string_agg(line, chr(10) ORDER BY place)).replace('-0.00%', '0.00%') AS text
FROM lines
GROUP BY date, prev_date
