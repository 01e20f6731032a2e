SELECT date, user_id, count(*) FILTER (service = 'feed') AS feed_rows,
       count(*) FILTER (service = 'messenger') AS messages,
       max(os) FILTER (service = 'feed') AS feed_os,
       max(os) FILTER (service = 'messenger') AS messenger_os,
       max(max(loaded_at)) OVER (PARTITION BY date) >= TIMESTAMP '2024-01-31' AS refreshed
FROM {{app_events}}
GROUP BY date, user_id
