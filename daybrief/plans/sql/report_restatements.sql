SELECT run_id, as_of - 1 AS date,
       count(DISTINCT user_id) FILTER (loaded_at <= started_at) AS seen_dau,
       count(DISTINCT user_id) AS final_dau,
       count(*) FILTER (action = 'view' AND loaded_at <= started_at) AS seen_views,
       count(*) FILTER (action = 'view') AS final_views,
       count(*) FILTER (action = 'like' AND loaded_at <= started_at) AS seen_likes,
       count(*) FILTER (action = 'like') AS final_likes,
       round_even(100 * (final_views - seen_views) / nullif(final_views, 0) * 100, 0) / 100
           AS missed_views_p
FROM report_runs
LEFT JOIN {{feed_events}} AS feed ON feed.date = as_of - 1
WHERE outcome = 'success'
GROUP BY run_id, as_of
