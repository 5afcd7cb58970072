SELECT car, action_time::DATE AS pass_day, min(action_time) FILTER (area_id = '01') AS first_time_a,
       min(action_time) FILTER (area_id = '02') AS first_time_b,
       string_agg(monitor_id, '-->' ORDER BY place) AS car_track
FROM tracked
GROUP BY car, pass_day
HAVING first_time_a IS NOT NULL AND first_time_b IS NOT NULL
