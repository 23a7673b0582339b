WITH {decoded}
SELECT epoch_ms(ts_ms // 5000 * 5000) AS window_start,
       epoch_ms(ts_ms // 5000 * 5000 + 5000) AS window_end,
       {position_measures},
       count(*) AS n_points
FROM decoded
WHERE reason IS NULL OR reason = 'bad_position'
GROUP BY ALL
