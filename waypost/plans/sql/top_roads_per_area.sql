WITH roads AS (
    SELECT area_id, road_id, count(*) AS cnt FROM passages GROUP BY area_id, road_id
)
SELECT *, 1 + (SELECT count(*) FROM roads o WHERE o.area_id IS NOT DISTINCT FROM r.area_id AND o.cnt > r.cnt) AS rk
FROM roads r
WHERE rk <= 3
