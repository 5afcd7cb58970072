SELECT CASE grouping(area_id, road_id, monitor_id)
           WHEN 0 THEN 'checkpoint' WHEN 1 THEN 'road' WHEN 3 THEN 'area' ELSE 'city'
       END AS grain,
       area_id, road_id, monitor_id, count(*) AS passage_count, count(DISTINCT car) AS vehicle_count,
       count(*) FILTER (speed > 90) AS high_count, avg(speed) AS mean_speed
FROM typed
GROUP BY ROLLUP (area_id, road_id, monitor_id)
