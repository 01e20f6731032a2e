SELECT user_id, time, os FROM {{message_events}}
