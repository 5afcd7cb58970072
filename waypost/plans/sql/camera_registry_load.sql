SELECT monitor_id, camera_id, count(*) AS entry_count,
       count(*) OVER (PARTITION BY monitor_id) AS checkpoint_cameras,
       count(*) OVER (PARTITION BY camera_id) AS id_checkpoints
FROM cameras
WHERE monitor_id <> '' AND camera_id <> ''
GROUP BY monitor_id, camera_id
