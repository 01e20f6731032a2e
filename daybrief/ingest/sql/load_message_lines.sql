WITH fields AS (
    SELECT line_id, string_split(payload, chr(9)) AS parts,
           try_cast(regexp_extract(parts[1], '^[0-9]{1,18}$') AS BIGINT) AS user_id,
           try_cast(regexp_extract(parts[2], '^[0-9]{1,18}$') AS BIGINT) AS receiver_id,
           try_cast(parts[3] AS TIMESTAMP) AS time, nullif(parts[4], '\N') AS os,
           CASE WHEN len(parts) IS DISTINCT FROM 4 THEN 'malformed'
                WHEN user_id IS NULL THEN 'bad_user'
                WHEN length(parts[3]) = 19 AND time::TEXT = parts[3] THEN 'ok'
                ELSE 'bad_time' END AS status
    FROM (SELECT DISTINCT * FROM message_lines)
)
SELECT line_id, status, user_id, receiver_id, time, os FROM fields WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM fields WHERE status <> 'ok'
