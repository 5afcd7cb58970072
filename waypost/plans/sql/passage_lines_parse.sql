SELECT message_id, date, monitor_id, camera_id, car, action_time, speed, road_id, area_id FROM good_lines
