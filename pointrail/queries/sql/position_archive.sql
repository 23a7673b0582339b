WITH {live}
SELECT id, source_id, make_timestamp(epoch_us(ts)) AS ts, x, y FROM pointer_positions
UNION ALL
SELECT arrival_no + (SELECT coalesce(max(id), 0) FROM pointer_positions), source_id,
       epoch_ms(ts_ms), x, y
FROM live
