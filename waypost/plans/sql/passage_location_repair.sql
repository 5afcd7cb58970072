WITH located AS (
    SELECT plain.*, CASE WHEN plain.monitor_id IN (SELECT monitor_id FROM registry) THEN plain.monitor_id
                         ELSE coalesce(home, plain.monitor_id) END AS site
    FROM plain
    LEFT JOIN (SELECT camera_id, min(monitor_id) AS home FROM registry GROUP BY ALL HAVING count(*) = 1) USING (camera_id)
),
roads AS (
    SELECT site, road_id AS road FROM located WHERE road_id IS NOT NULL GROUP BY site, road_id
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY site)
),
site_areas AS (
    SELECT site, area_id AS area FROM located WHERE area_id IS NOT NULL GROUP BY site, area_id
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY site)
)
SELECT date, site AS monitor_id, camera_id, car, action_time, speed,
       coalesce(road, road_id) AS road_id, coalesce(area, area_id) AS area_id,
       concat_ws(',', CASE WHEN site <> coalesce(located.monitor_id, '') THEN 'monitor_id' END,
                      CASE WHEN road <> coalesce(located.road_id, '') THEN 'road_id' END,
                      CASE WHEN area <> coalesce(located.area_id, '') THEN 'area_id' END) AS repaired_fields
FROM located LEFT JOIN roads USING (site) LEFT JOIN site_areas USING (site)
