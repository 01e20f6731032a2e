WITH history AS (
    SELECT *, max(date) OVER (PARTITION BY user_id) AS final_day,
           date - (dense_rank() OVER (PARTITION BY user_id ORDER BY date))::INT AS streak
    FROM {{app_events}}
), streaks AS (
    SELECT user_id, streak, count(DISTINCT date) AS days FROM history GROUP BY ALL
)
SELECT user_id, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS active_days, max(days) AS longest_streak,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       count(DISTINCT post_id) AS posts, count(*) FILTER (service = 'messenger') AS messages,
       max(os) FILTER (date = final_day) AS last_os
FROM history
JOIN streaks USING (user_id, streak)
GROUP BY user_id
