'Nombre de points: ' || n_points AS count_line,
printf('Position X moyenne: %.2f', floor((200 * sum_x + n_points) / (2 * n_points)) / 100)
    AS x_line,
printf('Position Y moyenne: %.2f', floor((200 * sum_y + n_points) / (2 * n_points)) / 100)
    AS y_line,
printf('Distance parcourue: %.2f pixels', floor(distance * 100 + 0.5) / 100) AS distance_line
