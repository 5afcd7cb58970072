SELECT car, count(*) AS move_count, 0 - avg(ln(rate)) AS surprise, min(rate) AS lowest_rate
FROM (
    SELECT car,
           count(*) OVER (PARTITION BY from_monitor_id, monitor_id)
               / count(*) OVER (PARTITION BY from_monitor_id) AS rate
    FROM visits
    WHERE from_monitor_id IS NOT NULL
)
GROUP BY car
HAVING move_count >= 5
