SELECT start_date AS date, count(DISTINCT user_id) AS new_users,
       count(*) FILTER (source = 'ads') AS ads_traffic,
       count(*) FILTER (source = 'organic') AS organic_traffic
FROM {{first_seen}}
GROUP BY start_date
