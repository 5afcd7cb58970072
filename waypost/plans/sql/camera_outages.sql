WITH used AS (
    SELECT monitor_id, camera_id, action_time, max(action_time) OVER (PARTITION BY monitor_id) AS latest
    FROM typed
    WHERE monitor_id IS NOT NULL AND action_time IS NOT NULL
),
gaps AS (
    SELECT monitor_id, camera_id, latest, action_time AS last_seen,
           lead(action_time) OVER (PARTITION BY monitor_id, camera_id ORDER BY action_time) AS next_seen
    FROM (SELECT DISTINCT * FROM used) JOIN registry USING (monitor_id, camera_id)
)
SELECT g.monitor_id, g.camera_id, last_seen, next_seen, count(*) AS other_passages
FROM gaps g
JOIN used u ON u.monitor_id = g.monitor_id AND action_time > last_seen AND action_time < coalesce(next_seen, g.latest)
WHERE coalesce(next_seen, g.latest) >= last_seen + INTERVAL 6 HOURS
GROUP BY ALL
HAVING count(*) >= 50
