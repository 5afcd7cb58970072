WITH task AS (
    SELECT * FROM requests WHERE task_id = 1 AND start_date IS NOT NULL AND end_date IS NOT NULL AND top_num IS NOT NULL
),
chosen AS (SELECT typed.*, top_num FROM typed JOIN task ON date BETWEEN start_date AND end_date),
flows AS (SELECT monitor_id, top_num, count(*) AS total FROM chosen WHERE monitor_id IS NOT NULL GROUP BY ALL)
SELECT 'monitor_state' AS result_table, monitor_id AS item, count(*) AS total
FROM registry ANTI JOIN chosen USING (monitor_id, camera_id) WHERE EXISTS (FROM task) GROUP BY ALL
UNION ALL
SELECT 'topn_monitor_car_count', monitor_id, total FROM flows
UNION ALL
SELECT 'topn_monitor_detail_info', monitor_id, total FROM flows
QUALIFY row_number() OVER (ORDER BY total DESC, monitor_id) <= top_num
UNION ALL
SELECT 'top10_speed_detail', monitor_id, list_sum(max(speed, 10))::BIGINT
FROM chosen WHERE monitor_id IS NOT NULL AND speed IS NOT NULL GROUP BY monitor_id, top_num
QUALIFY row_number() OVER (
    ORDER BY count(*) FILTER (speed > 90) DESC, count(*) FILTER (speed > 60) DESC, count(*) DESC, monitor_id
) <= top_num
UNION ALL
SELECT 'car_track', car, count(*)
FROM chosen WHERE car IS NOT NULL AND monitor_id IS NOT NULL AND action_time IS NOT NULL GROUP BY car
UNION ALL
SELECT 'random_extract_car', strftime(action_time, '%H') AS hour,
       least(count(*), 100 * count(*) // sum(count(*)) OVER ())::BIGINT AS quota
FROM chosen WHERE action_time IS NOT NULL GROUP BY hour QUALIFY quota > 0
