WITH feed AS {{feed_events}}, hours AS (
    SELECT date + to_hours(unnest(range(24))) AS hour_start FROM (SELECT DISTINCT date FROM feed)
), counts AS (
    SELECT hour_start, cells.os, count(DISTINCT user_id) AS users
    FROM (SELECT hour_start, unnest(['iOS', 'Android']) AS os FROM hours) AS cells
    LEFT JOIN feed ON feed.os = cells.os AND date_trunc('hour', time) = hour_start
    GROUP BY ALL
), history AS (
    SELECT now.*, past.users AS earlier,
           (median(past.users) OVER (PARTITION BY now.hour_start, now.os))::BIGINT AS baseline
    FROM (SELECT *, unnest(generate_series(1, 7)) AS back FROM counts) AS now
    JOIN counts AS past ON past.os = now.os AND past.hour_start = now.hour_start - to_days(back)
)
SELECT hour_start, os, users, baseline, median(abs(earlier - baseline))::BIGINT AS spread,
       CASE WHEN users > baseline + 5 * greatest(spread, 1) THEN 'high'
            WHEN users < baseline - 5 * greatest(spread, 1) THEN 'low'
            ELSE 'normal' END AS flag
FROM history
GROUP BY hour_start, os, users, baseline
HAVING count(*) = 7
