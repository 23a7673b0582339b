WITH {points}
SELECT floor(x / 120)::BIGINT AS bin_x, floor(y / 120)::BIGINT AS bin_y, count(*) AS n_points,
       count(DISTINCT source_id) AS n_sources, count(*) / (SELECT count(*) FROM points) AS share
FROM points
GROUP BY bin_x, bin_y
