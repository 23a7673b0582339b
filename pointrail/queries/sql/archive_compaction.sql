WITH marked AS (
    SELECT *,
           coalesce(strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%d'), 'unknown') AS archive_day,
           ts IS NULL OR id = min(id) OVER (PARTITION BY source_id, ts, x, y) AS kept
    FROM pointer_positions
)
SELECT archive_day, count(*) AS n_before, count(*) FILTER (kept) AS n_after,
       count(DISTINCT source_id) AS n_sources, min(id) AS min_id, max(id) FILTER (kept) AS max_id
FROM marked
GROUP BY ALL
