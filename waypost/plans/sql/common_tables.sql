-- Named subqueries that the other statements build on, in DuckDB's dialect.
plain AS (
    SELECT nullif(date, '') AS date, nullif(monitor_id, '') AS monitor_id,
           nullif(camera_id, '') AS camera_id, nullif(car, '') AS car,
           nullif(action_time, '') AS action_time, nullif(speed, '') AS speed,
           nullif(road_id, '') AS road_id, nullif(area_id, '') AS area_id
    FROM passages
),
typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001'
             THEN try_cast(date AS DATE) END AS date,
        CASE WHEN regexp_full_match(action_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                  AND action_time >= '0001'
             THEN try_cast(action_time AS TIMESTAMP) END AS action_time,
        CASE WHEN regexp_full_match(speed, '[+-]?\d{1,9}') THEN speed::BIGINT END AS speed
    ), date AS date_text, action_time AS time_text, speed AS speed_text
    FROM plain
),
registry AS (
    SELECT DISTINCT monitor_id, camera_id FROM cameras WHERE monitor_id <> '' AND camera_id <> ''
),
camera_states AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM passages p WHERE p.monitor_id = r.monitor_id AND p.camera_id = r.camera_id
    ) AS silent
    FROM registry r
),
tracked AS (
    SELECT *, row_number() OVER (PARTITION BY car ORDER BY action_time, monitor_id, area_id NULLS LAST) AS place
    FROM typed
    WHERE car IS NOT NULL AND monitor_id IS NOT NULL AND action_time IS NOT NULL
),
steps AS (
    SELECT *, lag(monitor_id) OVER track AS from_monitor_id, lag(area_id) OVER track AS from_area_id,
           lag(action_time) OVER track AS from_time,
           date_diff('second', lag(action_time) OVER track, action_time) AS seconds
    FROM tracked
    WINDOW track AS (PARTITION BY car ORDER BY place)
),
visits AS (
    SELECT car, monitor_id, from_monitor_id, action_time,
           row_number() OVER (PARTITION BY car ORDER BY place) AS visit_no
    FROM steps
    WHERE from_monitor_id IS DISTINCT FROM monitor_id
),
moves AS (
    SELECT car, from_time, action_time AS to_time, from_monitor_id, monitor_id AS to_monitor_id, seconds
    FROM steps
    WHERE from_monitor_id <> monitor_id AND seconds BETWEEN 1 AND 1800
),
trip_steps AS (
    SELECT *, 1 + count(*) FILTER (seconds > 1800) OVER (PARTITION BY car ORDER BY place) AS trip_no
    FROM steps
),
plate_times AS (
    SELECT *, count(*) OVER (PARTITION BY car) AS times
    FROM (SELECT DISTINCT car, action_time FROM typed WHERE car IS NOT NULL AND action_time IS NOT NULL)
),
spellings AS (
    SELECT car, times, car[:place - 1] AS head, car[place + 1:] AS tail
    FROM (SELECT *, unnest(range(1, length(car) + 1)) AS place FROM (SELECT DISTINCT car, times FROM plate_times))
),
lookalikes AS (
    SELECT rare.car, known.car AS known_car, abs(date_diff('second', once.action_time, often.action_time)) AS gap
    FROM spellings rare
    JOIN spellings known USING (head, tail)
    JOIN plate_times once ON once.car = rare.car
    JOIN plate_times often ON often.car = known.car
    WHERE rare.times = 1 AND known.times >= 5 AND gap <= 600
),
task_values AS (
    SELECT task_id, name, CASE WHEN json_type(value) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN value ->> '$' END AS text
    FROM (
        SELECT task_id, name, coalesce(document -> name -> 0, document -> name) AS value
        FROM (
            SELECT task_id, CASE WHEN json_valid(task_param) THEN task_param::JSON END AS document,
                   unnest(['startDate', 'endDate', 'topNum', 'areaName']) AS name
            FROM analysis_tasks
        )
    )
),
requests AS (
    SELECT task_id,
           max(day) FILTER (name = 'startDate') AS start_date,
           max(day) FILTER (name = 'endDate') AS end_date,
           max(CASE WHEN regexp_full_match(text, '\d{1,9}') THEN text::BIGINT END) FILTER (name = 'topNum') AS top_num,
           max(nullif(text, '')) FILTER (name = 'areaName') AS area_name
    FROM (
        SELECT *, CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001'
                       THEN try_cast(text AS DATE) END AS day
        FROM task_values
    )
    GROUP BY task_id
),
lines AS (
    SELECT message_id, make_timestamp(epoch_us(received_at)) AS received_at, line, f AS fields,
           CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d') AND f[1] >= '0001'
                THEN try_cast(f[1] AS DATE) END AS date,
           nullif(f[2], '') AS monitor_id, nullif(f[3], '') AS camera_id, nullif(f[4], '') AS car,
           CASE WHEN regexp_full_match(f[5], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND f[5] >= '0001'
                THEN try_cast(f[5] AS TIMESTAMP) END AS action_time,
           CASE WHEN regexp_full_match(f[6], '[+-]?\d{1,9}') THEN f[6]::BIGINT END AS speed,
           nullif(f[7], '') AS road_id, nullif(f[8], '') AS area_id
    FROM (SELECT *, string_split(line, chr(9)) AS f FROM passage_lines)
),
good_lines AS (
    SELECT * FROM lines
    WHERE len(fields) = 8 AND date IS NOT NULL AND action_time IS NOT NULL AND speed IS NOT NULL
),
timely_lines AS (
    SELECT * FROM good_lines WHERE abs(epoch_us(received_at) - epoch_us(action_time)) <= 60000000
)
