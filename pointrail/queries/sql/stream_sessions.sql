WITH {live},
marked AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY source_id ORDER BY ts_ms) > 30000 AS starts
    FROM live
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY source_id ORDER BY ts_ms) AS session_no
    FROM marked
)
SELECT source_id, epoch_ms(min(ts_ms)) AS start_ts, epoch_ms(max(ts_ms)) AS end_ts,
       count(*) AS n_points, min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y
FROM numbered
GROUP BY source_id, session_no
