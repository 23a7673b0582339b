{points},
instants AS (
    SELECT * FROM points QUALIFY id = max(id) OVER (PARTITION BY source_id, ts_ms)
)
