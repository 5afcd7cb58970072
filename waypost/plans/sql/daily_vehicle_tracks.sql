SELECT car, action_time::DATE AS pass_day, string_agg(monitor_id, '-->' ORDER BY place) AS car_track
FROM tracked
GROUP BY car, pass_day
