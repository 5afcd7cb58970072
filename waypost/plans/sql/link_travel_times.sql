SELECT from_monitor_id, to_monitor_id, count(*) AS move_count, avg(seconds) AS mean_seconds,
       list_sort(list(seconds))[(50 * count(*) + 99) // 100] AS p50_seconds,
       list_sort(list(seconds))[(95 * count(*) + 99) // 100] AS p95_seconds
FROM moves
GROUP BY from_monitor_id, to_monitor_id
