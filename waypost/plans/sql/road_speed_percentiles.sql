SELECT road_id, hour_of_day, n AS passage_count, speeds[(15 * n + 99) // 100] AS p15_speed,
       speeds[(50 * n + 99) // 100] AS p50_speed, speeds[(85 * n + 99) // 100] AS p85_speed
FROM (
    SELECT road_id, hour(action_time) AS hour_of_day, count(*) AS n, list_sort(list(speed)) AS speeds
    FROM typed
    WHERE road_id IS NOT NULL AND action_time IS NOT NULL AND speed IS NOT NULL
    GROUP BY road_id, hour_of_day
)
