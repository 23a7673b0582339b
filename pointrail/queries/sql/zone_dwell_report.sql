WITH {timed_steps}
SELECT zone_id, zone_name, count(id) AS n_points, count(DISTINCT source_id) AS n_sources,
       count(id) FILTER (
           NOT (linked AND x_min <= prev_x AND prev_x < x_max
                       AND y_min <= prev_y AND prev_y < y_max)
       ) AS n_visits,
       coalesce(sum(stay_ms) FILTER (stay_ms <= 30000), 0)::BIGINT AS dwell_ms
FROM screen_zones LEFT JOIN steps ON x_min <= x AND x < x_max AND y_min <= y AND y < y_max
GROUP BY ALL
