WITH {refreshes}
SELECT source_id, refresh_start, n_points, n_dropped, sum_x / n_points AS avg_x,
       sum_y / n_points AS avg_y, distance, n_cells, is_current
FROM refreshes
