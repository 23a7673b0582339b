SELECT source_id, row_number() OVER (PARTITION BY source_id ORDER BY id) AS message_no,
       'gesture' AS type, gesture_type AS gesture, epoch_us(ts) // 1000 AS ts_ms,
       json_object('type', 'gesture', 'gesture', gesture, 'timestamp', ts_ms)::VARCHAR AS payload
FROM gesture_events
WHERE ts IS NOT NULL AND gesture_type IS NOT NULL
