WITH RECURSIVE visits AS (SELECT DISTINCT user_id, date FROM {{app_events}}),
observed AS (SELECT date FROM {{report_days}} UNION SELECT date - 1 FROM {{report_days}}),
idle AS (
    SELECT user_id, observed.date, min(observed.date - visits.date) AS days
    FROM observed
    JOIN visits ON visits.date <= observed.date
    GROUP BY ALL
), moves AS (
    SELECT date,
           CASE WHEN days = 0 THEN 'active' WHEN days < 7 THEN 'recent'
                WHEN days < 30 THEN 'lapsing' ELSE 'dormant' END AS target,
           lag(target) OVER (PARTITION BY user_id ORDER BY date) AS origin
    FROM idle
    QUALIFY date >= DATE '2024-01-24'
), states AS (
    SELECT unnest(['active', 'recent', 'lapsing', 'dormant']) AS state
), rates AS (
    SELECT a.state AS origin, b.state AS target,
           coalesce(
               (SELECT avg((moves.target = b.state)::INT) FROM moves WHERE moves.origin = a.state),
               (a.state = b.state)::INT
           ) AS rate
    FROM states AS a, states AS b
), projected(date, state, users) AS (
    SELECT DATE '2024-01-30', state,
           (SELECT count(*) FROM moves WHERE date = DATE '2024-01-30' AND target = state)::DOUBLE
    FROM states
    UNION ALL
    SELECT date + 1, target,
           sum(users * rate)
               + (target = 'active')::INT * (SELECT count(*) FROM moves WHERE origin IS NULL) / 7
    FROM projected
    JOIN rates ON origin = state
    WHERE date < DATE '2024-02-27'
    GROUP BY date, target
)
SELECT * FROM projected WHERE date >= DATE '2024-01-31'
