WITH habits AS (
    SELECT service, user_id, count(*) AS active_days
    FROM {{service_user_days}}
    WHERE date IN {{report_days}}
    GROUP BY ALL
), bars AS (
    SELECT service, unnest(generate_series(1, 7))::INT AS active_days
    FROM (VALUES ('feed'), ('messenger'), ('app')) AS services(service)
), counted AS (
    SELECT bars.*, count(user_id) AS users
    FROM bars
    LEFT JOIN habits USING (service, active_days)
    GROUP BY ALL
)
SELECT *, round_even(100 * users / nullif(sum(users) OVER (PARTITION BY service), 0) * 100, 0) / 100
           AS users_p
FROM counted
