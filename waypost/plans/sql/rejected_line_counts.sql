SELECT hour_start, reason, count(*) AS line_count, count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS line_share
FROM (
    SELECT date_trunc('hour', received_at) AS hour_start,
           CASE WHEN coalesce(line, '') = '' THEN 'empty'
                WHEN len(fields) < 8 THEN 'too_few_fields'
                WHEN len(fields) > 8 THEN 'too_many_fields'
                WHEN date IS NULL THEN 'bad_date'
                WHEN action_time IS NULL THEN 'bad_time'
                WHEN speed IS NULL THEN 'bad_speed'
           END AS reason
    FROM lines
)
GROUP BY hour_start, reason
QUALIFY reason IS NOT NULL
