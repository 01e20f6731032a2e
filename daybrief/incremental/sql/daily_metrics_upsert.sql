SELECT date, run_id, count(DISTINCT user_id) AS dau, count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (action = 'like') AS likes, likes / nullif(views, 0) AS ctr
FROM report_runs
JOIN {{feed_events}} ON date BETWEEN as_of - 7 AND as_of - 1 AND loaded_at <= started_at
WHERE report = 'feed' AND outcome = 'success'
GROUP BY date, run_id, started_at
QUALIFY row_number() OVER (PARTITION BY date ORDER BY started_at DESC, run_id DESC) = 1
