SELECT area_id, make_timestamp(tick * 5000000) AS tick_time, count(*) AS vehicle_count
FROM (
    SELECT car, tick, first(area_id ORDER BY received_at DESC, message_id DESC) AS area_id
    FROM (SELECT *, epoch_us(received_at) // 5000000 + unnest(range(122)) AS tick FROM good_lines)
    WHERE car IS NOT NULL AND area_id IS NOT NULL AND tick * 5000000 - epoch_us(received_at) BETWEEN 1 AND 600000000
    GROUP BY car, tick
)
GROUP BY ALL
