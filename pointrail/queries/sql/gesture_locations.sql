WITH {points}
SELECT e.id AS event_id, e.source_id, make_timestamp(epoch_us(e.ts)) AS ts, gesture_type,
       p.id AS position_id, x, y
FROM gesture_events e
LEFT JOIN points p
    ON p.source_id = e.source_id AND epoch_us(e.ts) - epoch_us(p.ts) BETWEEN 0 AND 5000000
QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY p.ts DESC, p.id DESC) = 1
