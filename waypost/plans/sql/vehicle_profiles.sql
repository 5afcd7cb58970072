WITH starts AS (
    SELECT car, monitor_id AS usual_start_id
    FROM (SELECT car, first(monitor_id ORDER BY place) AS monitor_id FROM tracked GROUP BY car, action_time::DATE)
    GROUP BY car, monitor_id
    QUALIFY row_number() OVER (PARTITION BY car ORDER BY count(*) DESC, monitor_id) = 1
)
SELECT car, count(*) AS passage_count, min(action_time) AS first_seen, max(action_time) AS last_seen,
       count(DISTINCT action_time::DATE) AS active_days, count(DISTINCT monitor_id) AS checkpoint_count,
       count(DISTINCT area_id) AS area_count, usual_start_id, avg(speed) AS mean_speed, max(speed) AS max_speed
FROM tracked JOIN starts USING (car)
GROUP BY car, usual_start_id
