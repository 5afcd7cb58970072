SELECT 1::BIGINT AS task_id, car, string_agg(monitor_id, '-->' ORDER BY place) AS car_track FROM tracked GROUP BY car
