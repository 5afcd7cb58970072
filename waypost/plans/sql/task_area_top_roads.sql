SELECT task_id, area_id, road_id, count(*) AS cnt,
       rank() OVER (PARTITION BY task_id, area_id ORDER BY count(*) DESC) AS rk
FROM requests
JOIN (SELECT DISTINCT area_id, area_name FROM areas) USING (area_name)
JOIN typed USING (area_id)
WHERE road_id IS NOT NULL AND date BETWEEN start_date AND end_date
GROUP BY task_id, top_num, area_id, road_id
QUALIFY rk <= top_num
