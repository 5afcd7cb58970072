SELECT car, count(*) AS passage_count, count(*) FILTER (speed > 90) AS high_count,
       count(DISTINCT action_time::DATE) FILTER (speed > 90) AS high_days, max(speed) AS max_speed,
       first(action_time ORDER BY speed DESC, action_time, monitor_id) AS worst_time,
       first(monitor_id ORDER BY speed DESC, action_time, monitor_id) AS worst_monitor_id
FROM (SELECT DISTINCT car, monitor_id, action_time, speed FROM tracked WHERE speed IS NOT NULL)
GROUP BY car
HAVING high_days >= 3
