WITH drawn AS (
    SELECT 'basic' AS figure, 'Feed activity' AS figure_title, date, [1, 2, 3, 4] AS positions,
           ['DAU', 'Likes', 'Views', 'CTR'] AS titles
    FROM {{feed_daily}}
    UNION ALL
    SELECT 'feed', 'Feed audience and engagement', date, [1, 2, 3, 4, 5, 6, 7, 8],
           ['DAU', 'Split by platform', 'New users', 'Split by source', 'Views', 'Number of posts',
            'Likes', 'CTR']
    FROM {{feed_report}}
    UNION ALL
    SELECT 'messenger', 'Messenger audience and volume', date, [1, 2, 4],
           ['DAU', 'Split by platform', 'Messages sent']
    FROM {{messenger_report}}
    UNION ALL
    SELECT 'messenger', 'Messenger audience and volume', date, [3],
           ['Users using both feed & message services']
    FROM {{cross_service_users}}
)
SELECT figure, position, title, figure_title,
       count(*) * if(title LIKE 'Split%', 2, 1) AS points,
       min(date) AS first_date, max(date) AS last_date
FROM (SELECT *, unnest(positions) AS position, unnest(titles) AS title FROM drawn)
GROUP BY figure, position, title, figure_title
