WITH {live}
SELECT source_id, ts_ms, x, y, seq, received_at
FROM live
QUALIFY row_number() OVER (PARTITION BY source_id, ts_ms, x, y ORDER BY seq) = 1
