WITH raw AS (
    SELECT 'feed' AS service, *,
           row_number() OVER (PARTITION BY user_id, post_id, action, time, os, source) AS copy
    FROM feed_actions
    UNION ALL BY NAME
    SELECT 'messenger' AS service, *,
           row_number() OVER (PARTITION BY user_id, receiver_id, time, os) AS copy
    FROM message_actions
), rules AS (
    SELECT service,
           unnest(['null_user', 'null_time', 'unknown_os', 'repeated', 'future', 'late']) AS rule
    FROM (VALUES ('feed'), ('messenger')) AS services(service)
    UNION ALL
    SELECT 'feed', unnest(['null_post', 'unknown_action', 'unknown_source'])
)
SELECT service, rule,
       count(copy) FILTER (CASE rule
           WHEN 'null_user' THEN user_id IS NULL
           WHEN 'null_time' THEN time IS NULL
           WHEN 'null_post' THEN post_id IS NULL
           WHEN 'unknown_os' THEN coalesce(os NOT IN ('iOS', 'Android'), true)
           WHEN 'unknown_action' THEN coalesce(action NOT IN ('view', 'like'), true)
           WHEN 'unknown_source' THEN coalesce(source NOT IN ('ads', 'organic'), true)
           WHEN 'repeated' THEN copy > 1
           WHEN 'future' THEN time > loaded_at
           WHEN 'late' THEN loaded_at > time::DATE + INTERVAL 35 HOUR
       END) AS failed,
       count(copy) AS total
FROM rules
LEFT JOIN raw USING (service)
GROUP BY service, rule
