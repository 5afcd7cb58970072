SELECT hour(action_time) AS hour_of_day, count(*) AS passage_count,
       (100 * count(*) // sum(count(*)) OVER ())::BIGINT AS quota
FROM typed
WHERE action_time IS NOT NULL
GROUP BY hour_of_day
