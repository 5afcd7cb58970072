SELECT car, time_a, time_b, date_diff('second', time_a, time_b) AS gap_seconds
FROM (SELECT DISTINCT car, action_time AS time_a FROM timely_lines WHERE area_id = '01')
JOIN (SELECT DISTINCT car, action_time AS time_b FROM timely_lines WHERE area_id = '02') USING (car)
WHERE abs(gap_seconds) <= 1800
