WITH {points},
grids AS (
    SELECT source_id, min(x) AS origin_x, min(y) AS origin_y,
           ceil((max(x)::BIGINT - min(x) + 1) / 20)::BIGINT AS bin_width,
           ceil((max(y)::BIGINT - min(y) + 1) / 20)::BIGINT AS bin_height
    FROM points
    GROUP BY ALL
)
SELECT source_id, (x::BIGINT - origin_x) // bin_width AS bin_x,
       (y::BIGINT - origin_y) // bin_height AS bin_y,
       origin_x, origin_y, bin_width, bin_height, count(*) AS n_points
FROM points JOIN grids USING (source_id)
GROUP BY ALL
