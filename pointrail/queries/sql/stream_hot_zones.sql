WITH {live},
cells AS (
    SELECT epoch_ms((ts_ms // 10000 - back) * 10000) AS window_start,
           floor(x / 120)::BIGINT AS bin_x, floor(y / 120)::BIGINT AS bin_y, count(*) AS n_points
    FROM (SELECT *, unnest(range(6)) AS back FROM live)
    GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (
           PARTITION BY window_start ORDER BY n_points DESC, bin_x, bin_y
       )::INT AS zone_rank,
       bin_x, bin_y, n_points
FROM cells
QUALIFY zone_rank <= 3
