WITH feed AS (SELECT * FROM {{feed_events}} WHERE post_id IS NOT NULL), liked AS (
    SELECT user_id, post_id, time AS like_time, count(*) AS copies
    FROM feed
    WHERE action = 'like'
    GROUP BY ALL
)
SELECT liked.*, viewed.time AS view_time,
       (epoch_us(like_time) - epoch_us(viewed.time)) // 1000000 AS delay_seconds
FROM liked
ASOF LEFT JOIN (SELECT * FROM feed WHERE action = 'view') AS viewed
    ON viewed.user_id = liked.user_id AND viewed.post_id = liked.post_id
        AND viewed.time <= like_time
