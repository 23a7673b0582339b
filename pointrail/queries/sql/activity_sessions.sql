WITH {timed_steps},
numbered AS (
    SELECT *, count(*) FILTER (NOT linked) OVER w AS session_no
    FROM steps
    WINDOW w AS (PARTITION BY source_id ORDER BY ts_ms, id)
)
SELECT source_id, session_no, epoch_ms(min(ts_ms)) AS start_ts, epoch_ms(max(ts_ms)) AS end_ts,
       count(*) AS n_points, coalesce(sum(step) FILTER (linked), 0) AS distance,
       coalesce(sum(dt_ms) FILTER (linked AND step > 0), 0)::BIGINT AS moving_ms
FROM numbered
GROUP BY ALL
