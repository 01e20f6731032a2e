WITH days AS (SELECT date, count(*) AS events FROM {{feed_events}} GROUP BY date)
SELECT newest.date + 1 AS as_of, newest.date - 6 AS first_day, newest.date AS last_day,
       sum(covered.events)::BIGINT AS events
FROM days AS newest
JOIN days AS covered ON covered.date BETWEEN newest.date - 6 AND newest.date
GROUP BY newest.date
