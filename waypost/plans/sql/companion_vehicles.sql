WITH points AS (
    SELECT DISTINCT car, monitor_id, action_time FROM tracked
)
SELECT a.car AS car_a, b.car AS car_b, count(DISTINCT a.monitor_id) AS checkpoint_count, count(*) AS meeting_count,
       min(least(a.action_time, b.action_time)) AS first_meeting,
       max(least(a.action_time, b.action_time)) AS last_meeting
FROM (SELECT *, action_time + to_seconds(unnest(range(-5, 6))) AS near FROM points) a
JOIN points b ON b.monitor_id = a.monitor_id AND b.action_time = a.near AND a.car < b.car
GROUP BY car_a, car_b
HAVING checkpoint_count >= 5
