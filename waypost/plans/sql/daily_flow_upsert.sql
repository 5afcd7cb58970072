SELECT action_time::DATE AS pass_day, monitor_id, count(*) AS passage_count,
       count(*) FILTER (speed > 90) AS high_count,
       count(*) FILTER (speed BETWEEN 61 AND 90) AS middle_count,
       count(*) FILTER (speed <= 60) AS low_count,
       CASE WHEN max(date) < '2021-02-12' THEN 'kept' WHEN min(date) >= '2021-02-12' THEN 'inserted' ELSE 'updated' END
           AS outcome
FROM typed
WHERE monitor_id IS NOT NULL AND date IS NOT NULL AND action_time IS NOT NULL
GROUP BY pass_day, monitor_id
