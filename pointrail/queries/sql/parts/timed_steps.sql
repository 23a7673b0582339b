{points},
steps AS (
    SELECT *, lag(x) OVER w AS prev_x, lag(y) OVER w AS prev_y,
           sqrt((x::DOUBLE - prev_x) ** 2 + (y::DOUBLE - prev_y) ** 2) AS step,
           ts_ms - lag(ts_ms) OVER w AS dt_ms, lead(ts_ms) OVER w - ts_ms AS stay_ms,
           coalesce(dt_ms <= 30000, false) AS linked
    FROM points
    WINDOW w AS (PARTITION BY source_id ORDER BY ts_ms, id)
)
