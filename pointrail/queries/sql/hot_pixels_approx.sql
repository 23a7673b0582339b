WITH {points}
SELECT row_number() OVER (ORDER BY count(*) DESC, x, y)::INT AS pixel_rank, x, y,
       count(*) AS approx_count
FROM points
GROUP BY x, y
QUALIFY pixel_rank <= 100
