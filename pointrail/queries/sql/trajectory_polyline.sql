WITH {points}
SELECT source_id, date_trunc('minute', ts) AS bucket_start, count(*) AS n_points,
       string_agg(x || ',' || y, ' ' ORDER BY id) AS polyline
FROM points
GROUP BY ALL
