WITH reads AS (
    SELECT coalesce(likely_car, car) AS car, monitor_id, action_time, likely_car IS NOT NULL AS moved
    FROM tracked
    LEFT JOIN (SELECT car, first(known_car ORDER BY gap, known_car) AS likely_car FROM lookalikes GROUP BY car) USING (car)
)
SELECT car, string_agg(monitor_id, '-->' ORDER BY action_time, monitor_id) FILTER (opens) AS car_track,
       count(*) FILTER (opens) AS crossing_count, count(*) AS read_count, count(*) FILTER (moved) AS moved_count
FROM (
    SELECT *, coalesce(date_diff('second', lag(action_time) OVER earlier, action_time) > 5, true) AS opens
    FROM reads WINDOW earlier AS (PARTITION BY car, monitor_id ORDER BY action_time)
)
GROUP BY car
