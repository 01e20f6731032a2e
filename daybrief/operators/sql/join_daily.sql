SELECT *
FROM {{daily_engagement}}
JOIN {{platform_split}} USING (date)
JOIN {{daily_arrivals}} USING (date)
