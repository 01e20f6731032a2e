SELECT date, coalesce(feed.platform, 'all') AS platform, coalesce(feed.channel, 'all') AS channel,
       count(DISTINCT user_id) AS dau, count(DISTINCT post_id) AS posts,
       count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
       likes / nullif(views, 0) AS ctr
FROM {{append_columns}} AS feed
GROUP BY date, CUBE (feed.platform, feed.channel)
