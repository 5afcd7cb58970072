WITH live AS (
    SELECT monitor_id, time_bucket(INTERVAL 10 MINUTES, received_at) AS window_start, count(*) AS passage_count,
           (sum(speed) // count(*))::BIGINT AS avg_speed
    FROM good_lines
    GROUP BY monitor_id, window_start
),
usual AS (
    SELECT monitor_id, hour(action_time) AS hour_of_day, (sum(speed) // count(*))::BIGINT AS usual_speed
    FROM typed
    WHERE speed IS NOT NULL
    GROUP BY monitor_id, hour_of_day
)
SELECT live.*, usual_speed
FROM live JOIN usual ON usual.monitor_id = live.monitor_id AND hour_of_day = hour(window_start)
WHERE 2 * avg_speed < usual_speed
