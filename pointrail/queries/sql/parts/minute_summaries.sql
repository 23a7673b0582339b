{points},
steps AS (
    SELECT *, sqrt((x::DOUBLE - lag(x) OVER w) ** 2 + (y::DOUBLE - lag(y) OVER w) ** 2) AS step
    FROM points
    WINDOW w AS (PARTITION BY source_id, date_trunc('minute', ts) ORDER BY id)
),
summaries AS (
    SELECT source_id, date_trunc('minute', ts) AS bucket_start, count(*) AS n_points,
           sum(x) AS sum_x, sum(y) AS sum_y, coalesce(sum(step), 0) AS distance
    FROM steps
    GROUP BY ALL
)
