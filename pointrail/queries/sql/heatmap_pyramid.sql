WITH {points}
SELECT ts::DATE AS heatmap_date, cell_size, floor(x / cell_size)::BIGINT AS bin_x,
       floor(y / cell_size)::BIGINT AS bin_y, count(*) AS n_points,
       count(DISTINCT source_id) AS n_sources
FROM (SELECT *, unnest([15, 30, 60, 120, 240, 480]) AS cell_size FROM points)
GROUP BY ALL
