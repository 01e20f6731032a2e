WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY source, start_date) AS cohort_size
    FROM {{first_seen}}
    WHERE source IN ('ads', 'organic')
)
SELECT members.source, start_date, (date - start_date)::INT AS day_number, cohort_size,
       count(DISTINCT user_id) AS retained, retained / cohort_size AS retention
FROM members
JOIN {{feed_events}} USING (user_id)
WHERE date >= start_date
GROUP BY members.source, start_date, day_number, cohort_size
