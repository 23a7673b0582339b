WITH {refreshes},
{panel_cells},
heatmaps AS (
    SELECT source_id,
           string_agg(bin_x || ',' || bin_y || ':' || n_points, ' ' ORDER BY bin_x, bin_y) heatmap
    FROM panel_cells
    GROUP BY source_id
)
SELECT source_id, refresh_start, polyline, heatmap, {summary_lines}
FROM refreshes JOIN heatmaps USING (source_id)
WHERE is_current
