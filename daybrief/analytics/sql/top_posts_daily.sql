WITH posts AS (
    SELECT date, post_id, count(*) FILTER (action = 'view') AS views,
           count(DISTINCT user_id) FILTER (action = 'view') AS viewers,
           count(*) FILTER (action = 'like') AS likes
    FROM {{feed_events}}
    WHERE post_id IS NOT NULL
    GROUP BY ALL
)
SELECT date, (row_number() OVER (PARTITION BY date ORDER BY views DESC, post_id))::INT AS rank,
       post_id, views, viewers, likes, likes / views AS ctr
FROM posts
WHERE views > 0
QUALIFY rank <= 10
