bodies AS (
    SELECT seq, coalesce(source_id, 0) AS source_id, payload, error_code,
           make_timestamp(epoch_us(received_at)) AS received_at,
           try_cast(try(decode(payload)) AS JSON) AS body
    FROM position_messages
),
decoded AS (
    SELECT *,
           try_cast(regexp_extract(body -> '$.timestamp', '^-?\d+$') AS BIGINT) AS ts_ms,
           try_cast(regexp_extract(body -> '$.x', '^-?\d+$') AS INT) AS x,
           try_cast(regexp_extract(body -> '$.y', '^-?\d+$') AS INT) AS y,
           CASE WHEN error_code IS NOT NULL THEN 'transport_error'
                WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
                WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN ts_ms IS NULL OR ts_ms NOT BETWEEN 0 AND 253402300799999 THEN 'bad_timestamp'
                WHEN x IS NULL OR y IS NULL THEN 'bad_position'
           END AS reason
    FROM bodies
)
