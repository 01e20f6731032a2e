WITH counts AS (
    SELECT date, platform, channel, count(*) FILTER (action = 'view') AS views,
           count(*) FILTER (action = 'like') AS likes
    FROM {{append_columns}}
    WHERE action IN ('view', 'like')
    GROUP BY ALL
), segments AS (
    SELECT date AS day, platform, channel, views / sum(views) OVER (PARTITION BY date) AS share,
           if(views > 0, likes / views, 0) AS rate
    FROM counts
), steps AS (
    SELECT date, lag(date) OVER (ORDER BY date) AS prev_date
    FROM (SELECT DISTINCT date FROM counts WHERE views > 0)
    QUALIFY prev_date IS NOT NULL
), compared AS (
    SELECT date, platform, channel, prev_date,
           sum(if(day = date, share, 0)) AS w, sum(if(day = prev_date, share, 0)) AS prev_w,
           sum(if(day = date, rate, 0)) AS r, sum(if(day = prev_date, rate, 0)) AS prev_r
    FROM steps
    JOIN segments ON day IN (date, prev_date)
    GROUP BY ALL
)
SELECT date, platform, channel, prev_date, (w - prev_w) * prev_r AS mix_effect,
       w * (r - prev_r) AS rate_effect
FROM compared
