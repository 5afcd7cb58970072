SELECT monitor_id, pass_day, day_count, action_time AS peak_start, peak_count, peak_count / day_count AS peak_share
FROM (
    SELECT monitor_id, action_time, action_time::DATE AS pass_day, count(*) OVER one_day AS day_count,
           count(*) OVER (one_day ORDER BY action_time RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECONDS FOLLOWING)
               AS peak_count
    FROM typed
    WHERE monitor_id IS NOT NULL AND action_time IS NOT NULL
    WINDOW one_day AS (PARTITION BY monitor_id, action_time::DATE)
)
QUALIFY row_number() OVER (PARTITION BY monitor_id, pass_day ORDER BY peak_count DESC, action_time) = 1
