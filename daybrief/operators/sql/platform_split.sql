SELECT date, count(*) FILTER (os = 'iOS') AS ios_users,
       count(*) FILTER (os = 'Android') AS android_users
FROM {{user_day_platform}}
GROUP BY date
