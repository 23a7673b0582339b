WITH {decoded}
SELECT seq, source_id, reason, hex(payload) AS payload_hex, count(*) AS n_copies
FROM decoded
WHERE reason IS NOT NULL
GROUP BY ALL
