WITH {live}
SELECT arrival_no AS id, seq, source_id, ts_ms, x, y FROM live
