SELECT 1::BIGINT AS task_id, date, monitor_id, camera_id, car, action_time, number AS speed, road_id,
       row_number() OVER (
           PARTITION BY monitor_id ORDER BY number DESC, action_time DESC NULLS LAST, car, camera_id, date, road_id
       ) AS speed_rank
FROM passages
JOIN (SELECT DISTINCT speed_text, speed AS number FROM typed WHERE speed IS NOT NULL) ON speed_text = passages.speed
WHERE monitor_id IN (
    SELECT monitor_id FROM typed WHERE monitor_id IS NOT NULL AND speed IS NOT NULL
    GROUP BY monitor_id
    ORDER BY count(*) FILTER (speed > 90) DESC, count(*) FILTER (speed BETWEEN 61 AND 90) DESC,
             count(*) FILTER (speed <= 60) DESC, monitor_id
    LIMIT 3
)
QUALIFY speed_rank <= 10
