SELECT car, count(*) AS jump_count, min(seconds) AS shortest_seconds, min(action_time) AS first_jump,
       max(action_time) AS last_jump, count(DISTINCT action_time::DATE) AS jump_days
FROM steps
WHERE seconds <= 20 AND monitor_id <> from_monitor_id AND area_id <> from_area_id
GROUP BY car
HAVING jump_count >= 3
