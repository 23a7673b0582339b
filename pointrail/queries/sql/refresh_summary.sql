WITH {minute_summaries}
SELECT source_id, bucket_start, n_points, sum_x / n_points AS avg_x, sum_y / n_points AS avg_y,
       distance
FROM summaries
