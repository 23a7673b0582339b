SELECT 'pointer_positions' AS table_name, count(*) AS n_rows, coalesce(max(id), 0) + 1 AS next_id
FROM pointer_positions
UNION ALL
SELECT 'gesture_events', count(*), coalesce(max(id), 0) + 1 FROM gesture_events
