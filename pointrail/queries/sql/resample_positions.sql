WITH {instants},
pairs AS (
    SELECT *, lead(instants) OVER (PARTITION BY source_id ORDER BY ts_ms) AS b
    FROM instants
),
between_points AS (
    SELECT *, unnest(range(ts_ms // 100 * 100 + 100, b.ts_ms, 100)) AS tick_ms
    FROM pairs
    WHERE b.ts_ms - ts_ms <= 1000
)
SELECT source_id, epoch_ms(ts_ms) AS tick, x::DOUBLE AS x, y::DOUBLE AS y, false AS is_interpolated
FROM instants
WHERE ts_ms % 100 = 0
UNION ALL
SELECT source_id, epoch_ms(tick_ms), x + (b.x::DOUBLE - x) * (tick_ms - ts_ms) / (b.ts_ms - ts_ms),
       y + (b.y::DOUBLE - y) * (tick_ms - ts_ms) / (b.ts_ms - ts_ms), true
FROM between_points
