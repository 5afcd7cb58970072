SELECT origin_area_id, destination_area_id, hour(start_time) AS hour_of_day, count(*) AS trip_count,
       count(DISTINCT car) AS vehicle_count, avg(date_diff('second', start_time, end_time)) AS mean_seconds
FROM (
    SELECT car, min(action_time) AS start_time, max(action_time) AS end_time,
           first(area_id ORDER BY place) AS origin_area_id, last(area_id ORDER BY place) AS destination_area_id
    FROM trip_steps
    GROUP BY car, trip_no
    HAVING count(DISTINCT monitor_id) >= 2
)
WHERE origin_area_id IS NOT NULL AND destination_area_id IS NOT NULL
GROUP BY ALL
