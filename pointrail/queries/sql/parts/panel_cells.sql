panel_cells AS (
    SELECT source_id, floor(x / 120)::BIGINT AS bin_x, floor(y / 120)::BIGINT AS bin_y,
           refresh_start, count(*) AS n_points
    FROM shown JOIN refreshes USING (source_id, refresh_start)
    WHERE is_current
    GROUP BY ALL
)
