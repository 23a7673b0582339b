WITH {live},
{reports}
SELECT r.seq AS gesture_seq, r.source_id, gesture, r.ts_ms, count(x) AS n_points,
       min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y
FROM reports r
LEFT JOIN live p ON p.source_id = r.source_id AND p.ts_ms > r.ts_ms - 5000 AND p.ts_ms <= r.ts_ms
GROUP BY ALL
