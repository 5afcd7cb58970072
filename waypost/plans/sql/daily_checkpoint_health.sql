WITH days AS (
    SELECT DISTINCT date FROM typed WHERE date IS NOT NULL
),
states AS (
    SELECT date, monitor_id, seen IS NOT NULL AS working,
           lag(seen IS NOT NULL) OVER (PARTITION BY monitor_id, camera_id ORDER BY date) AS worked
    FROM (SELECT *, unnest((SELECT list(date) FROM days)) AS date FROM registry)
    LEFT JOIN (SELECT DISTINCT date, monitor_id, camera_id, true AS seen FROM typed) USING (date, monitor_id, camera_id)
)
SELECT date,
       count(DISTINCT monitor_id) - count(DISTINCT monitor_id) FILTER (NOT working) AS normal_monitor_count,
       count(*) FILTER (working) AS normal_camera_count,
       count(DISTINCT monitor_id) FILTER (NOT working) AS abnormal_monitor_count,
       count(*) FILTER (NOT working) AS abnormal_camera_count,
       count(*) FILTER (worked AND NOT working) AS failed_camera_count,
       count(*) FILTER (working AND NOT worked) AS recovered_camera_count
FROM days LEFT JOIN states USING (date)
GROUP BY date
