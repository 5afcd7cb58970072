SELECT monitor_id, window_start, window_start + INTERVAL 10 MINUTES AS window_end, count(*) AS passage_count,
       (sum(speed) // count(*))::BIGINT AS avg_speed
FROM (
    SELECT monitor_id, speed,
           time_bucket(INTERVAL 5 SECONDS, action_time) - to_seconds(unnest(range(0, 600, 5))) AS window_start
    FROM timely_lines
    WHERE monitor_id IS NOT NULL
)
GROUP BY monitor_id, window_start
