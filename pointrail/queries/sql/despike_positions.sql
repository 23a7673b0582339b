WITH {timed_steps},
smoothed AS (
    SELECT *, dt_ms <= 1000 AND stay_ms <= 1000 AS enclosed,
           if(enclosed, list_sort([prev_x, x, lead(x) OVER w])[2], x) AS new_x,
           if(enclosed, list_sort([prev_y, y, lead(y) OVER w])[2], y) AS new_y
    FROM steps
    WINDOW w AS (PARTITION BY source_id ORDER BY ts_ms, id)
)
SELECT id, source_id, epoch_ms(ts_ms) AS ts, new_x AS x, new_y AS y,
       new_x <> smoothed.x OR new_y <> smoothed.y AS is_changed
FROM smoothed
