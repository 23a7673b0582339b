WITH readers AS (
    SELECT reader, last(last_seq ORDER BY commit_id) AS resumed_after
    FROM reader_offsets
    GROUP BY ALL
)
SELECT reader, resumed_after, min(seq) AS first_seq, count(DISTINCT seq) AS n_messages,
       count(DISTINCT seq) FILTER (error_code IS NOT NULL) AS n_errors,
       greatest(resumed_after, (SELECT max(seq) FROM position_messages)) AS committed_seq
FROM readers LEFT JOIN position_messages ON seq > resumed_after
GROUP BY reader, resumed_after
