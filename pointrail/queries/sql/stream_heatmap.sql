WITH {points},
{live}
SELECT floor(x / 120)::BIGINT AS bin_x, floor(y / 120)::BIGINT AS bin_y, count(id) AS n_archived,
       count(seq) AS n_live, count(*) AS n_points
FROM (SELECT id, x, y FROM points UNION ALL BY NAME SELECT seq, x, y FROM live)
GROUP BY ALL
