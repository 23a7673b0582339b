WITH {live}
SELECT source_id, date_trunc('hour', received_at) AS hour_start, count(*) AS n_points,
       min(delay) AS min_lag_ms, avg(delay) AS avg_lag_ms, max(delay) AS max_lag_ms,
       count(*) FILTER (delay > 5000) AS n_late, count(*) FILTER (delay < 0) AS n_ahead
FROM (SELECT *, received_ms - ts_ms AS delay FROM live)
GROUP BY ALL
