SELECT car, string_agg(monitor_id, '-->' ORDER BY place) AS car_track,
       count(*) FILTER (date < '2021-02-12') AS old_count,
       count(*) FILTER (date >= '2021-02-12') AS added_count,
       max(action_time) AS last_seen
FROM tracked
WHERE date IS NOT NULL
GROUP BY car
