SELECT car FROM passages WHERE car <> '' AND area_id = '01'
INTERSECT
SELECT car FROM passages WHERE area_id = '02'
