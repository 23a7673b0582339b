WITH {live},
appended AS (
    SELECT id, source_id, epoch_us(ts) AS ts_us, x, y FROM pointer_positions
    UNION ALL
    SELECT arrival_no + (SELECT coalesce(max(id), 0) FROM pointer_positions), source_id,
           ts_ms * 1000, x, y
    FROM live
),
archived AS (SELECT *, ts_us // 1000 AS ts_ms FROM appended),
winners AS (
    SELECT DISTINCT sample_id, source_id, epoch_us(captured_at) // 1000 AS ts_ms, x, y
    FROM position_samples
    WHERE captured_at IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
    QUALIFY sample_id = max(sample_id) OVER (PARTITION BY source_id, ts_ms)
),
merged AS (
    SELECT id, source_id, ts_us, coalesce(w.x, a.x) AS x, coalesce(w.y, a.y) AS y
    FROM archived a LEFT JOIN winners w USING (source_id, ts_ms)
    UNION ALL
    SELECT row_number() OVER (ORDER BY sample_id) + (SELECT coalesce(max(id), 0) FROM archived),
           source_id, ts_ms * 1000, x, y
    FROM winners ANTI JOIN archived USING (source_id, ts_ms)
),
compacted AS (
    SELECT *, coalesce(strftime(make_timestamp(ts_us), '%Y-%m-%d'), 'unknown') AS archive_day,
           ts_us IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AS is_point
    FROM merged
    QUALIFY ts_us IS NULL OR id = min(id) OVER (PARTITION BY source_id, ts_us, x, y)
),
steps AS (
    SELECT *, sqrt((x::DOUBLE - lag(x) OVER w) ** 2 + (y::DOUBLE - lag(y) OVER w) ** 2) AS step
    FROM compacted
    WINDOW w AS (PARTITION BY source_id, archive_day, is_point ORDER BY ts_us // 1000, id)
)
SELECT source_id, archive_day, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id,
       count(*) FILTER (is_point) AS n_points, coalesce(sum(step) FILTER (is_point), 0) AS distance
FROM steps
GROUP BY ALL
