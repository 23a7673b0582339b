WITH {zones},
timed AS (
    SELECT id, source_id, coalesce(epoch_us(ts), epoch_us(TIMESTAMP '2024-06-01')) // 1000 AS ts_ms,
           coalesce(time_zone, 'UTC') AS time_zone, ts IS NULL AS was_defaulted
    FROM pointer_positions LEFT JOIN zones USING (source_id)
)
SELECT id, source_id, ts_ms, time_zone,
       strftime(timezone(time_zone, make_timestamptz(ts_ms * 1000)), '%Y-%m-%d %H:%M:%S.%g')
           AS local_time,
       was_defaulted
FROM timed
