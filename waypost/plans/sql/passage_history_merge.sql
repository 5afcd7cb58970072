SELECT *, 'history' AS origin FROM plain
UNION ALL
SELECT *, 'feed' FROM (
    SELECT fields[1], monitor_id, camera_id, car, fields[5], fields[6], road_id, area_id FROM good_lines
    EXCEPT
    SELECT * FROM plain
)
