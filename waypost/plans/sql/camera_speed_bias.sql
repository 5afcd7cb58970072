WITH used AS (
    SELECT monitor_id, camera_id, speed
    FROM typed
    WHERE monitor_id IS NOT NULL AND camera_id IS NOT NULL AND speed IS NOT NULL
),
own AS (
    SELECT monitor_id, camera_id, count(*) AS passage_count, list_sort(list(speed))[(count(*) + 1) // 2] AS median_speed
    FROM used
    GROUP BY monitor_id, camera_id
),
rest AS (
    SELECT own.monitor_id, own.camera_id, list_sort(list(speed))[(count(*) + 1) // 2] AS others_median
    FROM own JOIN used ON used.monitor_id = own.monitor_id AND used.camera_id <> own.camera_id
    GROUP BY own.monitor_id, own.camera_id
)
SELECT *, median_speed - others_median AS speed_bias FROM own LEFT JOIN rest USING (monitor_id, camera_id)
