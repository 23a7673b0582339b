WITH drawn AS (
    SELECT stroke_id, generate_subscripts(xs, 1)::INT AS point_no,
           unnest(xs) AS px, unnest(ys) AS py
    FROM labeled_strokes
    WHERE len(xs) = len(ys) AND list_count(xs) = len(xs) AND list_count(ys) = len(ys)
),
centred AS (
    SELECT stroke_id, point_no, px - avg(px) OVER w AS cx, py - avg(py) OVER w AS cy
    FROM drawn
    WINDOW w AS (PARTITION BY stroke_id)
)
SELECT stroke_id, point_no, if(extent > 0, cx / extent * 100, 0) AS x,
       if(extent > 0, cy / extent * 100, 0) AS y, extent
FROM (
    SELECT *, max(greatest(abs(cx), abs(cy))) OVER (PARTITION BY stroke_id) AS extent FROM centred
)
