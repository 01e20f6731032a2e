WITH raw AS (
    SELECT 'feed' AS service, user_id, time FROM feed_actions
    UNION ALL
    SELECT 'messenger', user_id, time FROM message_actions
), judged AS (
    SELECT *, user_id IS NOT NULL AND time IS NOT NULL AS kept FROM raw
)
SELECT service, time::DATE AS date, count(*) FILTER (kept) AS stored,
       count(*) FILTER (NOT kept) AS quarantined, count(DISTINCT user_id) FILTER (kept) AS users,
       min(time) FILTER (kept) AS first_time, max(time) FILTER (kept) AS last_time
FROM judged
GROUP BY ALL
