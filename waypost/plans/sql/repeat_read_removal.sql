WITH gaps AS (
    SELECT *,
           date_diff('second', lag(action_time) OVER (PARTITION BY car, monitor_id ORDER BY place), action_time) AS gap
    FROM tracked
)
SELECT car, monitor_id, min(action_time) AS first_time, max(action_time) AS last_time, count(*) AS read_count,
       count(DISTINCT camera_id) AS camera_count, max(speed) AS max_speed
FROM (SELECT *, count(*) FILTER (gap > 5) OVER (PARTITION BY car, monitor_id ORDER BY place) AS crossing FROM gaps)
GROUP BY car, monitor_id, crossing
