-- Each user's active days in each service and in the app as a whole.
SELECT service, date, user_id FROM {{app_events}}
UNION
SELECT 'app', date, user_id FROM {{app_events}}
