WITH {timed_steps},
{zones},
happenings AS (
    SELECT source_id, ts_ms, dt_ms, step, linked, true AS is_point FROM steps
    UNION ALL BY NAME
    SELECT source_id, epoch_us(ts) // 1000 AS ts_ms, false AS is_point
    FROM gesture_events
    WHERE ts IS NOT NULL
),
dated AS (
    SELECT *, coalesce(time_zone, 'UTC') AS place,
           timezone(place, make_timestamptz(ts_ms * 1000))::DATE AS local_date,
           linked AND local_date = timezone(place, make_timestamptz((ts_ms - dt_ms) * 1000))::DATE
               AS recorded
    FROM happenings LEFT JOIN zones USING (source_id)
)
SELECT source_id, local_date, count(*) FILTER (is_point) AS n_points,
       coalesce(sum(step) FILTER (recorded), 0) AS distance,
       coalesce(sum(dt_ms) FILTER (recorded), 0)::BIGINT AS recorded_ms,
       count(*) FILTER (NOT is_point) AS n_gestures
FROM dated
GROUP BY ALL
