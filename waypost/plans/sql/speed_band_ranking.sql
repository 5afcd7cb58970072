SELECT *, row_number() OVER (ORDER BY high_count DESC, middle_count DESC, low_count DESC, monitor_id) AS speed_rank
FROM (
    SELECT monitor_id, count(*) FILTER (speed > 90) AS high_count,
           count(*) FILTER (speed BETWEEN 61 AND 90) AS middle_count, count(*) FILTER (speed <= 60) AS low_count
    FROM typed
    WHERE monitor_id IS NOT NULL AND speed IS NOT NULL
    GROUP BY monitor_id
)
