SELECT car, trip_no, min(action_time) AS start_time, max(action_time) AS end_time, count(*) AS passage_count,
       string_agg(monitor_id, '-->' ORDER BY place) AS trip_track
FROM trip_steps
GROUP BY car, trip_no
