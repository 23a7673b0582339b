SELECT epoch_ms(epoch_us(ts) // 5000000 * 5000) AS window_start,
       epoch_ms(epoch_us(ts) // 5000000 * 5000 + 5000) AS window_end,
       {position_measures},
       count(*) AS n_points, count(DISTINCT source_id) AS n_sources
FROM pointer_positions
WHERE ts IS NOT NULL
GROUP BY ALL
