SELECT from_monitor_id, to_monitor_id, count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_monitor_id) AS rate
FROM (
    SELECT monitor_id AS from_monitor_id,
           lead(monitor_id) OVER (PARTITION BY car ORDER BY action_time, monitor_id) AS to_monitor_id
    FROM (SELECT DISTINCT car, monitor_id, action_time FROM timely_lines)
    WHERE car IS NOT NULL AND monitor_id IS NOT NULL
)
WHERE to_monitor_id IS NOT NULL
GROUP BY from_monitor_id, to_monitor_id
