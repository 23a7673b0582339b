WITH winners AS (
    SELECT DISTINCT sample_id, source_id, epoch_us(captured_at) // 1000 AS ts_ms, x, y
    FROM position_samples
    WHERE captured_at IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
    QUALIFY sample_id = max(sample_id) OVER (PARTITION BY source_id, ts_ms)
),
archived AS (SELECT *, epoch_us(ts) // 1000 AS ts_ms FROM pointer_positions)
SELECT id, source_id, make_timestamp(epoch_us(ts)) AS ts, coalesce(w.x, a.x) AS x,
       coalesce(w.y, a.y) AS y,
       if(sample_id IS NULL OR (w.x = a.x AND w.y = a.y), 'kept', 'updated') AS change
FROM archived a LEFT JOIN winners w USING (source_id, ts_ms)
UNION ALL
SELECT row_number() OVER (ORDER BY sample_id) + (SELECT coalesce(max(id), 0) FROM archived),
       source_id, epoch_ms(ts_ms), x, y, 'inserted'
FROM winners ANTI JOIN archived USING (source_id, ts_ms)
