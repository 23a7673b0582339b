{live},
shown AS (
    SELECT *, epoch_ms(received_ms // 100 * 100) AS refresh_start,
           count(*) OVER (PARTITION BY source_id, received_ms // 100) AS n_received
    FROM live
    QUALIFY row_number() OVER (
        PARTITION BY source_id, received_ms // 100 ORDER BY arrival_no DESC
    ) <= 1000
),
steps AS (
    SELECT *, sqrt((x::DOUBLE - lag(x) OVER w) ** 2 + (y::DOUBLE - lag(y) OVER w) ** 2) AS step
    FROM shown
    WINDOW w AS (PARTITION BY source_id, refresh_start ORDER BY arrival_no)
),
refreshes AS (
    SELECT source_id, refresh_start, count(*) AS n_points, max(n_received) - count(*) AS n_dropped,
           sum(x) AS sum_x, sum(y) AS sum_y, coalesce(sum(step), 0) AS distance,
           count(DISTINCT (floor(x / 120), floor(y / 120))) AS n_cells,
           string_agg(x || ',' || y, ' ' ORDER BY arrival_no) AS polyline,
           refresh_start = max(refresh_start) OVER (PARTITION BY source_id) AS is_current
    FROM steps
    GROUP BY source_id, refresh_start
)
