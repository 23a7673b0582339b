WITH {timed_steps},
numbered AS (
    SELECT *, count(*) FILTER (NOT linked OR step > 0) OVER w AS rest_no
    FROM steps
    WINDOW w AS (PARTITION BY source_id ORDER BY ts_ms, id)
)
SELECT first(id ORDER BY ts_ms, id) AS first_id, source_id, epoch_ms(min(ts_ms)) AS start_ts,
       max(ts_ms) - min(ts_ms) AS duration_ms, min(x) AS x, min(y) AS y, count(*) AS n_points
FROM numbered
GROUP BY source_id, rest_no
HAVING duration_ms >= 2000
