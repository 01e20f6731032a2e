WITH lines AS (
    SELECT least(user_id, receiver_id) AS user_a, greatest(user_id, receiver_id) AS user_b,
           user_id, time
    FROM {{message_events}}
    WHERE user_id <> receiver_id
), waits AS (
    SELECT *, if(user_id <> lag(user_id) OVER talk, epoch(time - lag(time) OVER talk), NULL) AS wait
    FROM lines
    WINDOW talk AS (PARTITION BY user_a, user_b ORDER BY time, user_id)
)
SELECT user_a, user_b, count(*) FILTER (user_id = user_a) AS sent_by_a,
       count(*) FILTER (user_id = user_b) AS sent_by_b, count(wait) AS replies,
       avg(wait) AS mean_reply_seconds, max(time) AS last_time
FROM waits
GROUP BY ALL
