WITH rates AS (
    SELECT unnest(['source', 'os']) AS dimension, unnest([max(source), max(os)]) AS label,
           count(*) FILTER (action = 'like') / nullif(count(*) FILTER (action = 'view'), 0) AS rate
    FROM {{feed_events}}
    GROUP BY user_id
), sides AS (
    SELECT dimension, side, count(rate) AS users, avg(rate) AS mean,
           var_samp(rate) / count(rate) AS error
    FROM (VALUES ('source', 'a', 'ads'), ('source', 'b', 'organic'),
                 ('os', 'a', 'iOS'), ('os', 'b', 'Android')) AS compared(dimension, side, label)
    LEFT JOIN rates USING (dimension, label)
    GROUP BY ALL
)
SELECT dimension, a.users AS users_a, b.users AS users_b, a.mean AS mean_a, b.mean AS mean_b,
       (a.mean - b.mean) / nullif(sqrt(a.error + b.error), 0) AS t_statistic,
       (a.error + b.error) ^ 2
           / nullif(a.error ^ 2 / (a.users - 1) + b.error ^ 2 / (b.users - 1), 0)
           AS degrees_of_freedom
FROM sides AS a
JOIN sides AS b USING (dimension)
WHERE a.side = 'a' AND b.side = 'b'
