-- Each nightly run judged by itself: its newest readings, set beside the last entry before it.
WITH decoded AS (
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
    SELECT partition, "offset", dev_id, time AS time_text, t AS time, temperature, distance, filllevel,
           battery, latitude, longitude, sensor_name, fill_level, CAST(t AS DATE) AS event_date
    FROM timed
), readings AS (
    SELECT d.*, m.timestamp, coalesce(filllevel, fill_level) AS fill
    FROM decoded d JOIN feed_messages m
        ON m.topic = 'bins' AND m.partition = d.partition AND m."offset" = d."offset"
    WHERE dev_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
      AND time IS NOT NULL AND coalesce(filllevel, fill_level) BETWEEN 0 AND 100
), runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-01-21', TIMESTAMP '2024-05-01', INTERVAL 1 DAY)) AS as_of
), winners AS (
    SELECT as_of, dev_id, fill AS fill_level, strftime(time, '%Y-%m-%d %H:%M:%S') AS time
    FROM runs JOIN readings ON timestamp < as_of AND time >= as_of - INTERVAL 300 HOUR
    QUALIFY row_number() OVER (PARTITION BY as_of, dev_id ORDER BY readings.time DESC, timestamp DESC,
                               partition DESC, "offset" DESC) = 1
), entries AS (
    SELECT * FROM winners
    UNION ALL SELECT TIMESTAMP '2000-01-01', dev_id, fill_level, time FROM fill_snapshot
), changes AS (
    SELECT *, lag(fill_level) OVER w AS old_fill_level, lag(time) OVER w AS old_time
    FROM entries WINDOW w AS (PARTITION BY dev_id ORDER BY as_of)
)
SELECT * FROM changes
WHERE as_of > TIMESTAMP '2000-01-01' AND (fill_level, time) IS DISTINCT FROM (old_fill_level, old_time)
