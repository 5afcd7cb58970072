WITH used AS (
    SELECT * FROM typed WHERE monitor_id IS NOT NULL AND action_time IS NOT NULL AND speed IS NOT NULL
),
slow AS (
    SELECT monitor_id, usual_speed, time_bucket(INTERVAL 10 MINUTES, action_time) AS slot,
           count(*) AS n, sum(speed) AS total
    FROM used
    JOIN (SELECT monitor_id, sum(speed) // count(*) AS usual_speed FROM used GROUP BY monitor_id) USING (monitor_id)
    GROUP BY monitor_id, usual_speed, slot
    HAVING 2 * (total // n) < usual_speed
)
SELECT monitor_id, min(slot) AS start_time, max(slot) + INTERVAL 10 MINUTES AS end_time,
       sum(n)::BIGINT AS passage_count, (sum(total) // sum(n))::BIGINT AS avg_speed, usual_speed::BIGINT AS usual_speed
FROM (SELECT *, epoch(slot) - 600 * row_number() OVER (PARTITION BY monitor_id ORDER BY slot) AS run FROM slow)
GROUP BY monitor_id, usual_speed, run
