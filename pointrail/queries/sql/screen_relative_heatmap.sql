WITH {points},
screens AS (SELECT * FROM devices WHERE screen_width > 0 AND screen_height > 0)
SELECT least(greatest(floor(16e0 * x / coalesce(screen_width, 1920)), -1), 16)::BIGINT AS bin_x,
       least(greatest(floor(9e0 * y / coalesce(screen_height, 1080)), -1), 9)::BIGINT AS bin_y,
       count(*) AS n_points, count(DISTINCT source_id) AS n_sources,
       count(*) / (SELECT count(*) FROM points) AS share
FROM points LEFT JOIN screens USING (source_id)
GROUP BY bin_x, bin_y
