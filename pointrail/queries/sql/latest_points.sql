WITH {points}
SELECT id, source_id, row_number() OVER (PARTITION BY source_id ORDER BY id DESC)::INT AS recency,
       ts, x, y
FROM points
QUALIFY recency <= 1000
