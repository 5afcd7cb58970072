SELECT monitor_id, count(*) AS camera_count, count(*) FILTER (silent) AS abnormal_camera_count,
       coalesce(string_agg(camera_id, ',' ORDER BY camera_id) FILTER (silent), '') AS abnormal_cameras,
       CASE WHEN bool_and(silent) THEN 'down' WHEN bool_or(silent) THEN 'degraded' ELSE 'normal' END AS status
FROM camera_states
GROUP BY monitor_id
