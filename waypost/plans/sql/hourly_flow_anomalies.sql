WITH counts AS (
    SELECT monitor_id, date_trunc('hour', action_time) AS hour_start, count(*) AS n
    FROM typed
    WHERE monitor_id IS NOT NULL AND action_time::DATE BETWEEN '2021-01-30' AND '2021-02-12'
    GROUP BY ALL
),
hours AS (
    SELECT monitor_id, unnest(range(TIMESTAMP '2021-01-30', TIMESTAMP '2021-02-13', INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT monitor_id FROM counts)
)
SELECT *, CASE WHEN passage_count > usual_count THEN 'high' ELSE 'low' END AS direction
FROM (
    SELECT monitor_id, hour_start, coalesce(n, 0) AS passage_count,
           median(coalesce(n, 0)) OVER (PARTITION BY monitor_id, hour(hour_start), isodow(hour_start) > 5)
               AS usual_count
    FROM hours LEFT JOIN counts USING (monitor_id, hour_start)
)
WHERE (passage_count - usual_count) ** 2 > 16 * (usual_count + 1)
