WITH links AS (
    SELECT DISTINCT from_monitor_id AS source, to_monitor_id AS target
    FROM road_links WHERE source <> '' AND target <> '' AND source <> target
),
middles AS (
    SELECT inward.source, outward.target, min(inward.target) AS middle
    FROM links inward JOIN links outward ON outward.source = inward.target AND outward.target <> inward.source
    WHERE NOT EXISTS (SELECT 1 FROM links WHERE source = inward.source AND target = outward.target)
    GROUP BY ALL HAVING count(*) = 1
)
SELECT middle AS monitor_id, a.action_time::DATE AS pass_day,
       count(*) FILTER (c.visit_no = a.visit_no + 2) AS seen_count, count(*) - seen_count AS missed_count,
       seen_count / count(*) AS capture_rate
FROM (SELECT *, visit_no + unnest([1, 2]) AS later_no FROM visits) a
JOIN visits c ON c.car = a.car AND c.visit_no = later_no
JOIN middles ON source = a.monitor_id AND target = c.monitor_id
WHERE c.from_monitor_id IN (source, middle) AND date_diff('second', a.action_time, c.action_time) <= 1800
GROUP BY middle, pass_day
