WITH {points}
SELECT id AS last_id, source_id, min(id) OVER w AS first_id, ts,
       string_agg(x::VARCHAR, ',') OVER w AS xs, string_agg(y::VARCHAR, ',') OVER w AS ys
FROM points
WINDOW w AS (PARTITION BY source_id ORDER BY id ROWS 49 PRECEDING)
QUALIFY count(*) OVER w = 50
