SELECT car, first(known_car ORDER BY gap, known_car) AS likely_car, min(gap) AS gap_seconds,
       count(DISTINCT known_car) AS candidate_count
FROM lookalikes
GROUP BY car
