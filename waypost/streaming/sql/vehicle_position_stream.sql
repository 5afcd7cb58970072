SELECT car, message_id, action_time, monitor_id, speed, road_id, area_id, count(*) OVER (PARTITION BY car) AS line_count
FROM good_lines
WHERE car IS NOT NULL AND monitor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY car ORDER BY action_time DESC, message_id DESC) = 1
