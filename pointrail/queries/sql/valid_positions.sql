WITH {live}
SELECT seq, source_id, received_at, ts_ms, x, y FROM live
