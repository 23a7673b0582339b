WITH {instants},
steps AS (
    SELECT source_id, ts_ms, lag(instants) OVER (PARTITION BY source_id ORDER BY ts_ms) AS a,
           instants AS b
    FROM instants
),
measured AS (
    SELECT *, sqrt((b.x::DOUBLE - a.x) ** 2 + (b.y::DOUBLE - a.y) ** 2) AS step,
           coalesce(step > 0 AND b.ts_ms - a.ts_ms <= 1000, false) AS moving
    FROM steps
),
segments AS (
    SELECT source_id, arg_min(a, ts_ms) AS a, arg_max(b, ts_ms) AS b, count(*) AS n_steps,
           sum(step) AS distance
    FROM (
        SELECT *, count(*) FILTER (NOT moving) OVER (PARTITION BY source_id ORDER BY ts_ms) AS run
        FROM measured
    )
    WHERE moving
    GROUP BY source_id, run
)
SELECT a.id AS first_id, source_id, b.id AS last_id, n_steps, b.ts_ms - a.ts_ms AS duration_ms,
       distance, sqrt((b.x::DOUBLE - a.x) ** 2 + (b.y::DOUBLE - a.y) ** 2) AS displacement,
       displacement / distance AS straightness
FROM segments
