SELECT task_id, p.date, p.monitor_id, p.camera_id, p.car, p.action_time, p.speed, p.road_id, p.area_id
FROM requests
JOIN (SELECT DISTINCT area_id, area_name FROM areas WHERE area_id <> '') a USING (area_name)
JOIN passages p ON p.area_id = a.area_id
JOIN (SELECT DISTINCT date_text, date AS day FROM typed) ON date_text = p.date
WHERE task_id = 1 AND day BETWEEN start_date AND end_date
