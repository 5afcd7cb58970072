SELECT monitor_id, date_trunc('hour', action_time) AS hour_start, count(*) AS plate_count,
       list(car ORDER BY car) AS plates
FROM tracked
GROUP BY monitor_id, hour_start
