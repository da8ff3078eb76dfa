-- Newest bin message per device: time (invalid lowest), arrival timestamp, partition, offset.
WITH msgs AS (
    SELECT partition, "offset", timestamp, value FROM feed_messages
    WHERE topic = 'bins' AND value IS NOT NULL AND coalesce(json_valid(value), false)
      AND json_type(value) = 'OBJECT'
), rec AS (
    SELECT partition, "offset", timestamp,
           json_extract_string(value, '$.dev_id') AS dev_id,
           json_extract_string(value, '$.time') AS time,
           CAST(json_extract(value, '$.temperature') AS DOUBLE) AS temperature,
           CAST(json_extract(value, '$.distance') AS BIGINT) AS distance,
           CAST(json_extract(value, '$.filllevel') AS DOUBLE) AS filllevel,
           CAST(json_extract(value, '$.battery') AS DOUBLE) AS battery,
           json_extract_string(value, '$.sensor_name') AS sensor_name,
           CAST(json_extract(value, '$.fill_level') AS DOUBLE) AS fill_level,
           CAST(json_extract(value, '$.lat_long.lat') AS DOUBLE) AS latitude,
           CAST(json_extract(value, '$.lat_long.lon') AS DOUBLE) AS longitude
    FROM msgs
), timed_u AS (
    SELECT *, CASE WHEN NOT coalesce(json_valid(time), false) THEN time
                WHEN json_type(time) = 'OBJECT'
                     AND json_type(time, '$."$date"') IS NOT DISTINCT FROM 'VARCHAR'
                THEN json_extract_string(time, '$."$date"')
                ELSE time END AS u
    FROM rec WHERE dev_id IS NOT NULL
), timed AS (
    SELECT * EXCLUDE (u), CASE WHEN regexp_full_match(u, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                THEN try_strptime(substr(u, 1, 19), '%Y-%m-%dT%H:%M:%S')
                     + to_microseconds(CAST(rpad(regexp_extract(u, '^.{19}\.(\d{1,6})', 1), 6, '0') AS BIGINT))
                     - CASE WHEN right(u, 1) = 'Z' THEN INTERVAL 0 MINUTE
                            ELSE to_minutes((CASE WHEN substr(u, length(u) - 5, 1) = '-' THEN -1 ELSE 1 END)
                                 * (CAST(substr(u, length(u) - 4, 2) AS BIGINT) * 60
                                    + CAST(right(u, 2) AS BIGINT))) END
           END AS t
    FROM timed_u
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dev_id ORDER BY t DESC NULLS LAST, timestamp DESC,
                                 partition DESC, "offset" DESC) AS rn
    FROM timed
)
SELECT dev_id AS id, t AS lastEdit, battery, filllevel AS fillLevel, temperature
FROM ranked WHERE rn = 1
