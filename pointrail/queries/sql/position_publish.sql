SELECT source_id, row_number() OVER (PARTITION BY source_id ORDER BY sample_id) AS message_no,
       epoch_us(captured_at) // 1000 AS ts_ms, x, y,
       json_object('timestamp', ts_ms, 'x', x, 'y', y)::VARCHAR AS payload
FROM position_samples
WHERE captured_at IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
