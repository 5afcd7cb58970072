SELECT *
FROM (
    SELECT monitor_id, received_at AS last_heard, received_at + INTERVAL 30 MINUTES AS alert_at,
           lead(received_at) OVER (PARTITION BY monitor_id ORDER BY received_at) AS next_heard
    FROM (SELECT DISTINCT monitor_id, received_at FROM good_lines WHERE monitor_id IS NOT NULL)
)
WHERE coalesce(next_heard, (SELECT max(received_at) FROM lines)) > alert_at
