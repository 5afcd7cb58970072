SELECT count(DISTINCT monitor_id) - count(DISTINCT monitor_id) FILTER (silent) AS healthy_monitor_id,
       count(DISTINCT monitor_id) FILTER (silent) AS error_monitor_id,
       count(DISTINCT camera_id) - count(DISTINCT camera_id) FILTER (silent) AS healthy_camera_id,
       count(DISTINCT camera_id) FILTER (silent) AS error_camera_id,
       (
           SELECT coalesce(string_agg(monitor_id || ':' || ids, '~~~' ORDER BY monitor_id), '')
           FROM (
               SELECT monitor_id, string_agg(camera_id, ',' ORDER BY camera_id) AS ids
               FROM camera_states WHERE silent GROUP BY monitor_id
           )
       ) AS error_camera_info
FROM camera_states
