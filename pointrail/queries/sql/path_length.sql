WITH {arrival_steps}
SELECT source_id, count(*) AS n_points, coalesce(sum(step), 0) AS distance, max(step) AS max_step
FROM steps
GROUP BY ALL
