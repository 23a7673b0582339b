WITH {points},
flags AS (
    SELECT id, id > min(id) OVER (PARTITION BY source_id, ts_ms, x, y) AS resent,
           ts_ms < max(ts_ms) OVER (PARTITION BY source_id ORDER BY id) AS out_of_order,
           ts_ms - lag(ts_ms) OVER (PARTITION BY source_id ORDER BY ts_ms, id) AS gap
    FROM points
)
SELECT source_id, count(*) AS n_rows, count(*) FILTER (resent IS NULL) AS n_incomplete,
       count(*) FILTER (resent) AS n_resent, count(*) FILTER (out_of_order) AS n_out_of_order,
       median(gap) FILTER (gap BETWEEN 1 AND 30000) AS median_gap_ms,
       count(*) FILTER (gap BETWEEN 201 AND 30000) AS n_stalls
FROM pointer_positions LEFT JOIN flags USING (id)
GROUP BY ALL
