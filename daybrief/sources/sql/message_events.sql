-- Messages that have a sender and a time, with their calendar day.
SELECT *, time::DATE AS date FROM message_actions WHERE user_id IS NOT NULL AND time IS NOT NULL
