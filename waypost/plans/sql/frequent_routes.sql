WITH onward AS (
    SELECT car,
           list(monitor_id) OVER (PARTITION BY car ORDER BY visit_no ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING) AS ids
    FROM visits
),
routes AS (
    SELECT route_length, ids[1:route_length] AS route, count(DISTINCT car) AS vehicle_count,
           count(*) AS occurrence_count
    FROM (SELECT *, unnest(range(3, len(ids) + 1)) AS route_length FROM onward)
    GROUP BY ALL
)
SELECT route_length,
       row_number() OVER (PARTITION BY route_length ORDER BY vehicle_count DESC, occurrence_count DESC, route)
           AS route_rank,
       route, vehicle_count, occurrence_count
FROM routes
QUALIFY route_rank <= 100
