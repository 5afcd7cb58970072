SELECT monitor_id, count(*) AS camera_count, list(camera_id ORDER BY camera_id) AS camera_ids,
       coalesce(list(camera_id ORDER BY camera_id) FILTER (registered IS NULL), []) AS unregistered_ids
FROM (SELECT DISTINCT monitor_id, camera_id FROM plain WHERE monitor_id IS NOT NULL AND camera_id IS NOT NULL)
LEFT JOIN (SELECT *, true AS registered FROM registry) USING (monitor_id, camera_id)
GROUP BY monitor_id
