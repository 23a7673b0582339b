gesture_bodies AS (
    SELECT seq, source_id, try_cast(try(decode(payload)) AS JSON) AS body
    FROM gesture_messages
    WHERE error_code IS NULL
),
reports AS (
    SELECT DISTINCT seq, coalesce(source_id, 0) AS source_id, body ->> '$.gesture' AS gesture,
           try_cast(regexp_extract(body -> '$.timestamp', '^-?\d+$') AS BIGINT) AS ts_ms
    FROM gesture_bodies
    WHERE (body ->> '$.type') = 'gesture' AND json_type(body, '$.gesture') = 'VARCHAR'
      AND length(gesture) BETWEEN 1 AND 50 AND ts_ms BETWEEN 0 AND 253402300799999
)
