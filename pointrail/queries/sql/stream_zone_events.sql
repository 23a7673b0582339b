WITH {live},
moves AS (
    SELECT *, lag(x) OVER w AS prev_x, lag(y) OVER w AS prev_y
    FROM live
    WINDOW w AS (PARTITION BY source_id ORDER BY arrival_no)
)
SELECT seq, zone_id, source_id,
       if(x_min <= x AND x < x_max AND y_min <= y AND y < y_max, 'enter', 'exit') AS event, ts_ms
FROM moves
JOIN screen_zones
    ON (x_min <= x AND x < x_max AND y_min <= y AND y < y_max)
    <> coalesce(x_min <= prev_x AND prev_x < x_max AND y_min <= prev_y AND prev_y < y_max, false)
