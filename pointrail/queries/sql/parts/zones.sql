zones AS (
    SELECT source_id, time_zone
    FROM devices
    WHERE time_zone IN (SELECT name FROM pg_timezone_names())
)
