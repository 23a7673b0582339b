WITH {instants},
steps AS (
    SELECT *, x::BIGINT - lag(x) OVER w AS dx, y::BIGINT - lag(y) OVER w AS dy
    FROM instants
    WINDOW w AS (PARTITION BY source_id ORDER BY ts_ms)
),
patterns AS (
    SELECT id, source_id, list((dx, dy)) OVER w AS moves,
           sum(sqrt(dx ** 2 + dy ** 2)) OVER w AS distance
    FROM steps
    WINDOW w AS (PARTITION BY source_id ORDER BY ts_ms ROWS 48 PRECEDING)
    QUALIFY count(*) FILTER (dx <> 0 OR dy <> 0) OVER w = 49
)
SELECT min(id) AS example_id, count(*) AS n_windows, count(DISTINCT source_id) AS n_sources,
       min(distance) AS distance
FROM patterns
GROUP BY moves
HAVING n_windows > 1
