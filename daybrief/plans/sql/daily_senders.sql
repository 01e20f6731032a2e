WITH senders AS (
    SELECT date, user_id, count(*) AS sent, max(os) AS os FROM {{message_events}} GROUP BY ALL
)
SELECT date, count(*) AS dau, sum(sent)::BIGINT AS messages,
       count(*) FILTER (os = 'iOS') AS ios_users, count(*) FILTER (os = 'Android') AS android_users
FROM senders
GROUP BY date
