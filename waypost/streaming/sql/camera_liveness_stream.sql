SELECT monitor_id, camera_id, count(message_id) AS line_count, max(received_at) AS last_received_at,
       CASE WHEN count(message_id) = 0 THEN 'never'
            WHEN max(received_at) < (SELECT max(received_at) FROM lines) - INTERVAL 60 MINUTES THEN 'silent'
            ELSE 'live'
       END AS status
FROM registry LEFT JOIN good_lines USING (monitor_id, camera_id)
GROUP BY monitor_id, camera_id
