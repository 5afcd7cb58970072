SELECT date, monitor_id, camera_id, car, action_time, speed, road_id, area_id,
       concat_ws(
           ',',
           CASE WHEN date IS NULL AND date_text IS NOT NULL THEN 'date' END,
           CASE WHEN action_time IS NULL AND time_text IS NOT NULL THEN 'action_time' END,
           CASE WHEN speed IS NULL AND speed_text IS NOT NULL THEN 'speed' END
       ) AS invalid_fields
FROM typed
