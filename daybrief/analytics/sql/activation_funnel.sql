WITH first_week AS (
    SELECT *, min(date) OVER (PARTITION BY user_id) AS start_date
    FROM {{app_events}}
    QUALIFY date <= start_date + 6
), viewers AS (
    SELECT user_id, min(time) AS viewed_at FROM first_week WHERE action = 'view' GROUP BY ALL
), likers AS (
    SELECT user_id, min(time) AS liked_at
    FROM first_week JOIN viewers USING (user_id)
    WHERE action = 'like' AND time >= viewed_at
    GROUP BY ALL
), senders AS (
    SELECT user_id, min(time) AS sent_at
    FROM first_week JOIN likers USING (user_id)
    WHERE service = 'messenger' AND time >= liked_at
    GROUP BY ALL
)
SELECT start_date, count(*) AS users, count(viewed_at) AS viewed, count(liked_at) AS liked,
       count(sent_at) AS messaged
FROM (SELECT DISTINCT user_id, start_date FROM first_week)
LEFT JOIN viewers USING (user_id)
LEFT JOIN likers USING (user_id)
LEFT JOIN senders USING (user_id)
GROUP BY start_date
