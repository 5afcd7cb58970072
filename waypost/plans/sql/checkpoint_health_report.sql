SELECT 1::BIGINT AS task_id,
       count(*) FILTER (silent_count = 0) AS normal_monitor_count,
       coalesce(sum(camera_count - silent_count), 0)::BIGINT AS normal_camera_count,
       count(*) FILTER (silent_count > 0) AS abnormal_monitor_count,
       coalesce(sum(silent_count), 0)::BIGINT AS abnormal_camera_count,
       coalesce(string_agg(monitor_id || ':' || silent_ids, '~~~' ORDER BY monitor_id), '')
           AS abnormal_monitor_camera_infos
FROM (
    SELECT monitor_id, count(*) AS camera_count, count(*) FILTER (silent) AS silent_count,
           string_agg(camera_id, ',' ORDER BY camera_id) FILTER (silent) AS silent_ids
    FROM camera_states
    GROUP BY monitor_id
)
