SELECT from_monitor_id, monitor_id AS to_monitor_id, count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_monitor_id) AS rate
FROM steps
WHERE from_monitor_id IS NOT NULL
GROUP BY from_monitor_id, monitor_id
