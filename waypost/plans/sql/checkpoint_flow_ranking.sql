SELECT 1::BIGINT AS task_id, monitor_id, count(*) AS car_count,
       row_number() OVER (ORDER BY count(*) DESC, monitor_id) AS flow_rank
FROM passages
WHERE monitor_id <> ''
GROUP BY monitor_id
