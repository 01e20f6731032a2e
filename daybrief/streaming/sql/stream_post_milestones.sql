WITH viewers AS (
    SELECT post_id, min(time) AS reached_at
    FROM {{feed_events}}
    WHERE action = 'view' AND post_id IS NOT NULL
    GROUP BY post_id, user_id
)
SELECT post_id, row_number() OVER (PARTITION BY post_id ORDER BY reached_at) AS milestone,
       reached_at
FROM viewers
QUALIFY regexp_full_match(milestone::TEXT, '10+')
