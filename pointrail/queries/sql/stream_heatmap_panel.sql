WITH {refreshes},
{panel_cells}
SELECT source_id, bin_x, bin_y, refresh_start, n_points FROM panel_cells
