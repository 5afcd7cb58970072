WITH links AS (
    SELECT from_monitor_id, to_monitor_id, min(length_m)::BIGINT AS length_m, max(speed_limit)::BIGINT AS speed_limit
    FROM road_links WHERE length_m > 0 AND speed_limit > 0 GROUP BY ALL
),
sightings AS (
    SELECT car, action_time, monitor_id, max(speed) AS speed,
           row_number() OVER (PARTITION BY car ORDER BY action_time, monitor_id) AS place
    FROM tracked GROUP BY car, action_time, monitor_id
)
SELECT a.car, a.action_time AS from_time, b.action_time AS to_time, links.*,
       3.6::DOUBLE * length_m / date_diff('second', from_time, to_time) AS section_speed,
       greatest(a.speed, b.speed) AS camera_speed, coalesce(5 * camera_speed <= 6 * speed_limit, true) AS camera_missed
FROM sightings a
JOIN sightings b ON b.car = a.car AND b.place = a.place + 1
JOIN links ON from_monitor_id = a.monitor_id AND to_monitor_id = b.monitor_id
WHERE a.monitor_id <> b.monitor_id AND from_time < to_time
  AND 3 * length_m > speed_limit::HUGEINT * date_diff('second', from_time, to_time)
