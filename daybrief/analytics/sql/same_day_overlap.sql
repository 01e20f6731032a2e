WITH feed AS (
    SELECT date, user_id, count(*) AS feed_rows, min(time) AS began
    FROM {{feed_events}}
    GROUP BY ALL
), sent AS (
    SELECT date, user_id, count(*) AS messages, min(time) AS began
    FROM {{message_events}}
    GROUP BY ALL
)
SELECT date, user_id, feed_rows, messages,
       CASE WHEN feed.began < sent.began THEN 'feed'
            WHEN feed.began > sent.began THEN 'messenger'
            ELSE 'tie' END AS first_service
FROM feed
JOIN sent USING (date, user_id)
