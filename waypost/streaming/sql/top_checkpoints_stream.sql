SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, monitor_id) AS flow_rank,
       monitor_id, count(*) AS car_count, count(*) FILTER (speed > 90) AS high_count,
       count(*) FILTER (speed BETWEEN 61 AND 90) AS middle_count, count(*) FILTER (speed <= 60) AS low_count
FROM (SELECT *, time_bucket(INTERVAL 10 MINUTES, received_at) AS window_start FROM good_lines)
WHERE monitor_id IS NOT NULL
GROUP BY window_start, monitor_id
QUALIFY flow_rank <= 3
