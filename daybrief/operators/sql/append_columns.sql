SELECT date, user_id, post_id, action, time, os, source,
       CASE WHEN os IN ('iOS', 'Android') THEN os ELSE 'other' END AS platform,
       CASE WHEN source IN ('ads', 'organic') THEN source ELSE 'other' END AS channel
FROM {{feed_events}}
