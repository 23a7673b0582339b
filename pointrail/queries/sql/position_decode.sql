WITH {decoded}
SELECT seq, source_id, ts_ms, x, y, reason IS NULL AS is_valid FROM decoded
