WITH members AS (
    SELECT car, area_id, count(*) OVER (PARTITION BY area_id) AS vehicles
    FROM (SELECT DISTINCT car, area_id FROM passages WHERE car <> '' AND area_id <> '')
)
SELECT a.area_id AS area_a, b.area_id AS area_b, a.vehicles AS vehicles_a, b.vehicles AS vehicles_b,
       count(*) AS common_count, count(*) / (a.vehicles + b.vehicles - count(*)) AS jaccard
FROM members a JOIN members b ON a.car = b.car AND a.area_id < b.area_id
GROUP BY a.area_id, b.area_id, a.vehicles, b.vehicles
