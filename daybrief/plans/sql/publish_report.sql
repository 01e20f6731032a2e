SELECT as_of, date, revision, count(DISTINCT user_id) AS dau,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       likes / nullif(views, 0) AS ctr
FROM {{feed_events}}
JOIN (VALUES (DATE '2024-01-30', 1, TIMESTAMP '2024-01-30 11:00:00'),
             (DATE '2024-01-31', 2, TIMESTAMP 'infinity')) AS editions(as_of, revision, seen_until)
    ON date BETWEEN as_of - 7 AND as_of - 1 AND loaded_at <= seen_until
GROUP BY as_of, date, revision
