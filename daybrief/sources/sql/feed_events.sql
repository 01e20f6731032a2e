-- Feed rows that have a user and a time, with their calendar day.
SELECT *, time::DATE AS date FROM feed_actions WHERE user_id IS NOT NULL AND time IS NOT NULL
