WITH {live},
deliveries AS (
    SELECT source_id, epoch_ms(ts_ms // 5000 * 5000) AS window_start,
           epoch_ms(received_ms // 5000 * 5000) AS delivery_start, count(*) AS n_new,
           sum(x) AS sum_x, sum(y) AS sum_y
    FROM live
    GROUP BY ALL
)
SELECT source_id, window_start, delivery_start, (row_number() OVER w)::INT AS revision, n_new,
       (sum(n_new) OVER w)::BIGINT AS n_points, sum(sum_x) OVER w / n_points AS avg_x,
       sum(sum_y) OVER w / n_points AS avg_y
FROM deliveries
WINDOW w AS (PARTITION BY source_id, window_start ORDER BY delivery_start)
