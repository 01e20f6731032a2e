WITH objects AS (
    SELECT line_id, loaded_at, if(try(json_type(payload)) = 'OBJECT', payload, NULL) AS object
    FROM (SELECT DISTINCT * FROM feed_lines)
), fields AS (
    SELECT *,
           try_cast(regexp_extract(object ->> 'user_id', '^[0-9]{1,18}$') AS BIGINT) AS user_id,
           try_cast(regexp_extract(object ->> 'post_id', '^[0-9]{1,18}$') AS BIGINT) AS post_id,
           object ->> 'action' AS action, object ->> 'os' AS os, object ->> 'source' AS source,
           object ->> 'time' AS written, try_cast(written AS TIMESTAMP) AS time,
           CASE WHEN object IS NULL THEN 'malformed'
                WHEN user_id IS NULL THEN 'bad_user'
                WHEN length(written) = 19 AND time::TEXT = written THEN 'ok'
                ELSE 'bad_time' END AS status
    FROM objects
)
SELECT line_id, status, user_id, post_id, action, time, os, source, loaded_at
FROM fields
WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status, loaded_at FROM fields WHERE status <> 'ok'
