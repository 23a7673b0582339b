WITH {live},
marked AS (
    SELECT *, ts_ms // 5000 * 5000 AS window_ms,
           max(ts_ms) OVER (
               PARTITION BY source_id ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS mark,
           coalesce(window_ms + 5000 <= mark - 5000, false) AS dropped
    FROM live
)
SELECT source_id, epoch_ms(window_ms) AS window_start, count(*) FILTER (NOT dropped) AS n_accepted,
       count(*) FILTER (NOT dropped AND ts_ms < mark) AS n_late_accepted,
       count(*) FILTER (dropped) AS n_dropped,
       avg(x) FILTER (NOT dropped) AS avg_x, avg(y) FILTER (NOT dropped) AS avg_y
FROM marked
GROUP BY ALL
