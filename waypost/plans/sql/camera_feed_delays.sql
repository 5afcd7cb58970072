SELECT monitor_id, camera_id, count(*) AS line_count,
       count(*) FILTER (delay > 60) AS late_count, count(*) FILTER (delay < -60) AS early_count,
       min(delay) AS min_delay_seconds, max(delay) AS max_delay_seconds
FROM (SELECT *, date_diff('microsecond', action_time, received_at) / 1e6 AS delay FROM good_lines)
WHERE monitor_id IS NOT NULL AND camera_id IS NOT NULL
GROUP BY monitor_id, camera_id
