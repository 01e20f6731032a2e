WITH delivered AS (
    SELECT *, time IS NULL OR time < TIMESTAMP '2024-01-24' AS covered
    FROM (
        SELECT 'feed' AS service, * FROM feed_actions
        UNION ALL BY NAME
        SELECT 'messenger' AS service, * FROM message_actions
    )
), erased AS (
    SELECT user_id FROM delivered
    WHERE user_id IS NOT NULL AND loaded_at < TIMESTAMP '2024-01-24'
    GROUP BY user_id HAVING max(time) < TIMESTAMP '2024-01-17'
), remaining AS (
    SELECT service, time::DATE AS date, user_id,
           receiver_id IS NULL OR (covered AND receiver_id IN (FROM erased)) AS lacks_receiver,
           min(time::DATE) OVER (PARTITION BY service, user_id) AS first_day
    FROM delivered
    WHERE (covered AND user_id IN (FROM erased)) IS NOT TRUE
)
SELECT service, date, count(*) AS events, count(DISTINCT user_id) AS users,
       count(*) FILTER (service = 'messenger' AND lacks_receiver) AS no_receiver,
       count(DISTINCT user_id) FILTER (date = first_day) AS new_users
FROM remaining GROUP BY ALL
