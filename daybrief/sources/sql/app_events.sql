-- The events of both services.
SELECT 'feed' AS service, * FROM {{feed_events}}
UNION ALL BY NAME
SELECT 'messenger' AS service, * FROM {{message_events}}
