SELECT user_id, time,
       coalesce(action = 'view', false) AS is_view, coalesce(action = 'like', false) AS is_like,
       coalesce(os = 'iOS', false) AS is_ios, coalesce(os = 'Android', false) AS is_android,
       coalesce(source = 'ads', false) AS is_ads, coalesce(source = 'organic', false) AS is_organic
FROM {{feed_events}}
