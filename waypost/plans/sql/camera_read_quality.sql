SELECT monitor_id, camera_id, count(listed) > 0 AS registered, count(*) AS passage_count,
       count(*) - count(DISTINCT [date_text, car, time_text, speed_text, road_id, area_id]) AS repeated_rows,
       count(*) - count(car) AS missing_plates,
       count(*) - count(action_time) AS bad_times,
       count(*) - count(speed) AS bad_speeds,
       count(*) FILTER (date > action_time::DATE) AS late_rows
FROM typed LEFT JOIN (SELECT *, true AS listed FROM registry) USING (monitor_id, camera_id)
WHERE monitor_id IS NOT NULL AND camera_id IS NOT NULL
GROUP BY monitor_id, camera_id
