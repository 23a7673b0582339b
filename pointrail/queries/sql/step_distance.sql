WITH {arrival_steps}
SELECT id, source_id, step FROM steps
