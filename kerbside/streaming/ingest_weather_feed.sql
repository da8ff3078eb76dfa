-- Decoded weather messages: one typed row per JSON object on the weather topic.
WITH msgs AS (
    SELECT partition, "offset", timestamp, value FROM feed_messages
    WHERE topic = 'weather' AND value IS NOT NULL AND coalesce(json_valid(value), false)
      AND json_type(value) = 'OBJECT'
), rec AS (
    SELECT partition, "offset", timestamp,
           json_extract_string(value, '$.dev_id') AS dev_id,
           json_extract_string(value, '$.sensor_name') AS sensor_name,
           json_extract_string(value, '$.time') AS time,
           CAST(json_extract(value, '$.airtemp') AS DOUBLE) AS airtemp,
           CAST(json_extract(value, '$.atmosphericpressure') AS DOUBLE) AS atmosphericpressure,
           CAST(json_extract(value, '$.battery') AS DOUBLE) AS battery,
           CAST(json_extract(value, '$.gustspeed') AS DOUBLE) AS gustspeed,
           CAST(json_extract(value, '$.precipitation') AS DOUBLE) AS precipitation,
           CAST(json_extract(value, '$.relativehumidity') AS DOUBLE) AS relativehumidity,
           CAST(json_extract(value, '$.strikes') AS DOUBLE) AS strikes,
           CAST(json_extract(value, '$.vapourpressure') AS DOUBLE) AS vapourpressure,
           CAST(json_extract(value, '$.winddirection') AS DOUBLE) AS winddirection,
           CAST(json_extract(value, '$.windspeed') AS DOUBLE) AS windspeed,
           CAST(json_extract(value, '$.lat_long.lat') AS DOUBLE) AS latitude,
           CAST(json_extract(value, '$.lat_long.lon') AS DOUBLE) AS longitude
    FROM msgs
), timed_u AS (
    SELECT *, CASE WHEN NOT coalesce(json_valid(time), false) THEN time
                WHEN json_type(time) = 'OBJECT'
                     AND json_type(time, '$."$date"') IS NOT DISTINCT FROM 'VARCHAR'
                THEN json_extract_string(time, '$."$date"')
                ELSE time END AS u
    FROM rec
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
)
SELECT partition, "offset", dev_id, sensor_name, time AS time_text, t AS time, airtemp,
       atmosphericpressure, battery, gustspeed, precipitation, relativehumidity, strikes,
       vapourpressure, winddirection, windspeed, latitude, longitude, CAST(t AS DATE) AS event_date
FROM timed
