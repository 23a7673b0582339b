{points},
steps AS (
    SELECT *, x::DOUBLE - lag(x) OVER w AS dx, y::DOUBLE - lag(y) OVER w AS dy,
           sqrt(dx * dx + dy * dy) AS step, ts_ms - lag(ts_ms) OVER w AS dt_ms
    FROM points
    WINDOW w AS (PARTITION BY source_id ORDER BY id)
)
