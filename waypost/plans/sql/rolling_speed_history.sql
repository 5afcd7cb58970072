WITH windows AS (
    SELECT monitor_id, step, (sum(speed) // count(*))::BIGINT AS avg_speed
    FROM (
        SELECT monitor_id, speed, floor(epoch(action_time) / 5)::BIGINT + unnest(range(1, 121)) AS step
        FROM typed
        WHERE monitor_id IS NOT NULL AND action_time IS NOT NULL AND speed IS NOT NULL
    )
    GROUP BY monitor_id, step
)
SELECT monitor_id, make_timestamp(min(step) * 5000000) AS first_window_end,
       make_timestamp(max(step) * 5000000) AS last_window_end, avg_speed
FROM (SELECT *, step - row_number() OVER (PARTITION BY monitor_id, avg_speed ORDER BY step) AS run FROM windows)
GROUP BY monitor_id, avg_speed, run
