SELECT service, user_id, time, date FROM {{app_events}}
