WITH moves AS (
    SELECT date, CASE WHEN os IN ('iOS', 'Android') THEN os ELSE 'other' END AS to_platform,
           lag(to_platform) OVER (PARTITION BY user_id ORDER BY date) AS from_platform
    FROM {{user_day_platform}}
)
SELECT date, from_platform, to_platform, count(*) AS users,
       users / sum(count(*)) OVER (PARTITION BY date, from_platform) AS share
FROM moves
WHERE from_platform IS NOT NULL
GROUP BY date, from_platform, to_platform
