WITH RECURSIVE route (step_no, monitor_id) AS (
    VALUES (1::BIGINT, '0001'), (2, '0002'), (3, '0003'), (4, '0004'), (5, '0005')
),
reached AS (
    SELECT step_no, car, visit_no FROM visits JOIN route USING (monitor_id) WHERE step_no = 1
    UNION ALL
    SELECT route.step_no, v.car, v.visit_no
    FROM reached r
    JOIN visits v ON v.car = r.car AND v.visit_no = r.visit_no + 1
    JOIN route ON route.step_no = r.step_no + 1 AND route.monitor_id = v.monitor_id
)
SELECT step_no, monitor_id, count(car) AS reach_count, count(DISTINCT car) AS vehicle_count,
       count(car) / nullif(lag(count(car)) OVER (ORDER BY step_no), 0) AS rate
FROM route LEFT JOIN reached USING (step_no)
GROUP BY step_no, monitor_id
