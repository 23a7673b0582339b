points AS (
    SELECT id, source_id, make_timestamp(epoch_us(ts)) AS ts, epoch_us(ts) // 1000 AS ts_ms, x, y
    FROM pointer_positions
    WHERE ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
)
