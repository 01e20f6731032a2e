WITH visits AS {{service_user_days}}
SELECT days.service, days.date,
       count(DISTINCT user_id) FILTER (visits.date = days.date) AS dau,
       count(DISTINCT user_id) FILTER (visits.date > days.date - 7) AS wau,
       count(DISTINCT user_id) AS mau, dau / mau AS stickiness
FROM (SELECT DISTINCT service, date FROM visits) AS days
JOIN visits ON visits.service = days.service AND visits.date BETWEEN days.date - 29 AND days.date
GROUP BY days.service, days.date
