WITH numbered AS (
    SELECT car, monitor_id, action_time, row_number() OVER () AS id FROM typed WHERE monitor_id IN ('0001', '0002')
)
SELECT car, count(DISTINCT a.id) AS count_a, count(DISTINCT b.id) AS count_b,
       min(abs(date_diff('second', a.action_time, b.action_time))) AS closest_seconds
FROM numbered a JOIN numbered b USING (car)
WHERE a.monitor_id = '0001' AND b.monitor_id = '0002'
GROUP BY car
