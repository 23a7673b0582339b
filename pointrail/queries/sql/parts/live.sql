{decoded},
live AS (
    SELECT seq, source_id, received_at, epoch_us(received_at) // 1000 AS received_ms, ts_ms, x, y,
           row_number() OVER (ORDER BY seq) AS arrival_no
    FROM decoded
    WHERE reason IS NULL
)
