SELECT date_trunc('hour', loaded_at) AS load_hour, count(*) FILTER (status = 'ok') AS accepted,
       count(*) FILTER (status <> 'ok') AS rejected, count(DISTINCT user_id) AS users,
       min(time) AS oldest_time
FROM {{parsed_feed_lines}}
GROUP BY ALL
