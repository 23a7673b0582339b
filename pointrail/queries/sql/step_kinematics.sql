WITH {arrival_steps}
SELECT id, source_id, step, dt_ms, CASE WHEN dt_ms > 0 THEN step / dt_ms * 1000 END AS speed,
       CASE WHEN step > 0 AND lag(step) OVER w > 0
            THEN 180 - abs(180 - degrees(abs(atan2(dy, dx) - lag(atan2(dy, dx)) OVER w)))
       END AS turn_deg
FROM steps
WINDOW w AS (PARTITION BY source_id ORDER BY id)
