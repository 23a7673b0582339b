WITH {timed_steps}
SELECT floor(prev_x / 120)::BIGINT AS from_x, floor(prev_y / 120)::BIGINT AS from_y,
       floor(x / 120)::BIGINT AS to_x, floor(y / 120)::BIGINT AS to_y, count(*) AS n_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_x, from_y) AS probability
FROM steps
WHERE linked AND (from_x <> to_x OR from_y <> to_y)
GROUP BY from_x, from_y, to_x, to_y
