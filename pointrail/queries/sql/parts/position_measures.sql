avg(x) AS avg_x, avg(y) AS avg_y, min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y
