WITH pairs AS (
    SELECT user_id, source, min(date) AS start_date,
           min(date) FILTER (loaded_at < TIMESTAMP '2024-01-24') AS first_load
    FROM {{feed_events}}
    GROUP BY ALL
)
SELECT user_id, source, start_date,
       CASE WHEN first_load IS NULL THEN 'inserted'
            WHEN start_date < first_load THEN 'moved'
            ELSE 'kept' END AS change
FROM pairs
