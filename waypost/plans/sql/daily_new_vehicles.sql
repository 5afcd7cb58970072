WITH seen AS (
    SELECT DISTINCT area_id, car, action_time::DATE AS day
    FROM typed
    WHERE car IS NOT NULL AND area_id IS NOT NULL AND action_time IS NOT NULL
),
so_far AS (
    SELECT area_id, pass_day, min(day) AS first_day, max(day) AS last_day, bool_or(day = pass_day - 1) AS day_before
    FROM (SELECT DISTINCT area_id, day AS pass_day FROM seen) JOIN seen USING (area_id)
    WHERE day <= pass_day
    GROUP BY area_id, pass_day, car
)
SELECT area_id, pass_day, count(*) FILTER (last_day = pass_day) AS vehicle_count,
       count(*) FILTER (first_day = pass_day) AS new_count,
       count(*) FILTER (last_day = pass_day AND day_before) AS returning_count,
       count(*) FILTER (last_day > pass_day - 7) AS week_count
FROM so_far
GROUP BY area_id, pass_day
