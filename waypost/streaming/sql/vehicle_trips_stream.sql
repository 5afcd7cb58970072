WITH gaps AS (
    SELECT *, date_diff('second', lag(action_time) OVER track, action_time) AS gap, row_number() OVER track AS place
    FROM (SELECT DISTINCT car, monitor_id, action_time FROM timely_lines)
    WHERE car IS NOT NULL AND monitor_id IS NOT NULL
    WINDOW track AS (PARTITION BY car ORDER BY action_time, monitor_id)
)
SELECT car, min(action_time) AS start_time, max(action_time) AS end_time, count(*) AS passage_count,
       string_agg(monitor_id, '-->' ORDER BY place) AS trip_track
FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY car ORDER BY place) AS trip FROM gaps)
GROUP BY car, trip
