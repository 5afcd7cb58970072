SELECT message_id, received_at, date, monitor_id, camera_id, car, action_time, speed, road_id, area_id
FROM good_lines
QUALIFY row_number() OVER (PARTITION BY line ORDER BY received_at, message_id) = 1
