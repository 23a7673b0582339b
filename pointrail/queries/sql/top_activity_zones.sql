WITH {points},
cells AS (
    SELECT source_id, floor(x / 120)::BIGINT AS bin_x, floor(y / 120)::BIGINT AS bin_y,
           count(*) AS n_points
    FROM points
    GROUP BY ALL
)
SELECT source_id,
       row_number() OVER (
           PARTITION BY source_id ORDER BY n_points DESC, bin_x, bin_y
       )::INT AS zone_rank,
       bin_x, bin_y, n_points, n_points / sum(n_points) OVER (PARTITION BY source_id) AS share
FROM cells
QUALIFY zone_rank <= 5
