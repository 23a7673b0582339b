WITH {live},
steps AS (
    SELECT *, sqrt((x::DOUBLE - lag(x) OVER w) ** 2 + (y::DOUBLE - lag(y) OVER w) ** 2) AS step
    FROM live
    WINDOW w AS (PARTITION BY source_id ORDER BY arrival_no)
)
SELECT source_id, count(*) AS n_points, coalesce(sum(step), 0) AS distance, max(seq) AS last_seq,
       arg_max(ts_ms, seq) AS last_ts_ms, arg_max(x, seq) AS last_x, arg_max(y, seq) AS last_y
FROM steps
GROUP BY ALL
