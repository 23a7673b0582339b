WITH events AS (
    SELECT *, epoch_us(ts) AS us, coalesce(us - lag(epoch_us(ts)) OVER w > 1000000, true) AS starts
    FROM gesture_events
    WHERE ts IS NOT NULL AND gesture_type IS NOT NULL
    WINDOW w AS (PARTITION BY source_id, gesture_type ORDER BY ts, id)
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER w AS episode_no
    FROM events
    WINDOW w AS (PARTITION BY source_id, gesture_type ORDER BY ts, id)
)
SELECT source_id, gesture_type, make_timestamp(min(us)) AS start_ts,
       make_timestamp(max(us)) AS end_ts, count(*) AS n_events,
       max(confidence) FILTER (NOT isnan(confidence)) AS max_confidence
FROM numbered
GROUP BY source_id, gesture_type, episode_no
