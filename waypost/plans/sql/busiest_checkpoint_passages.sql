SELECT 1::BIGINT AS task_id, date, monitor_id, camera_id, car, action_time, speed, road_id
FROM passages
WHERE monitor_id IN (
    SELECT monitor_id FROM passages WHERE monitor_id <> ''
    GROUP BY monitor_id ORDER BY count(*) DESC, monitor_id LIMIT 3
)
