SELECT grain, source_id, date_trunc(grain, make_timestamp(epoch_us(ts))) AS period_start,
       count(*) AS n_points, count(DISTINCT epoch_us(ts) // 5000000) AS n_windows,
       {position_measures}
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM pointer_positions)
WHERE ts IS NOT NULL
GROUP BY ALL
