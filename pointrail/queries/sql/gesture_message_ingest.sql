WITH {reports},
unknown AS (
    SELECT r.source_id, ts_ms, gesture, min(seq) AS seq
    FROM reports r
    ANTI JOIN gesture_events e
        ON e.source_id = r.source_id AND epoch_us(e.ts) = ts_ms * 1000 AND gesture_type = gesture
    GROUP BY ALL
)
SELECT id, source_id, make_timestamp(epoch_us(ts)) AS ts, gesture_type, confidence
FROM gesture_events
UNION ALL
SELECT row_number() OVER (ORDER BY seq) + (SELECT coalesce(max(id), 0) FROM gesture_events),
       source_id, epoch_ms(ts_ms), gesture, NULL
FROM unknown
