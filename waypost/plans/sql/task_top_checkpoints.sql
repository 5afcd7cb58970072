SELECT task_id, row_number() OVER (PARTITION BY task_id ORDER BY sum(n) DESC, monitor_id) AS flow_rank,
       monitor_id, sum(n)::BIGINT AS car_count
FROM requests
JOIN (SELECT date, monitor_id, count(*) AS n FROM typed GROUP BY ALL) ON date BETWEEN start_date AND end_date
WHERE monitor_id IS NOT NULL
GROUP BY task_id, top_num, monitor_id
QUALIFY flow_rank <= top_num
