SELECT monitor_id, count(*) AS match_count, count(DISTINCT car) AS vehicle_count, list(car ORDER BY car) AS plates
FROM passages
WHERE monitor_id <> '' AND contains(car, 'c')
GROUP BY monitor_id
