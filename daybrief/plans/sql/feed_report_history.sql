SELECT date, dau, posts, views, likes, ctr, ios_users, android_users,
       coalesce(arrivals.new_users, 0) AS new_users,
       coalesce(arrivals.ads_traffic, 0) AS ads_traffic,
       coalesce(arrivals.organic_traffic, 0) AS organic_traffic,
       android_users_p, ios_users_p,
       round_even(100 * arrivals.organic_traffic / arrivals.new_users * 100, 0) / 100
           AS organic_traffic_p,
       round_even(100 * arrivals.ads_traffic / arrivals.new_users * 100, 0) / 100 AS ads_traffic_p
FROM {{daily_engagement}}
JOIN {{percent_share}} USING (date, dau)
JOIN {{daily_posts}} USING (date)
LEFT JOIN {{daily_arrivals}} AS arrivals USING (date)
