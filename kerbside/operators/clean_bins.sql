-- Bin readings with a valid time and position, merged fill and renamed temperature.
WITH timed_u AS (
    SELECT *, CASE WHEN NOT coalesce(json_valid(time), false) THEN time
                WHEN json_type(time) = 'OBJECT'
                     AND json_type(time, '$."$date"') IS NOT DISTINCT FROM 'VARCHAR'
                THEN json_extract_string(time, '$."$date"')
                ELSE time END AS u
    FROM bin_readings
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
), located_raw AS (
    SELECT *,
           CASE WHEN regexp_full_match(lat_long, '\s*[+-]?\d+(\.\d+)?\s*,\s*[+-]?\d+(\.\d+)?\s*')
                THEN CAST(trim(split_part(lat_long, ',', 1)) AS DOUBLE)
                WHEN coalesce(json_valid(lat_long), false) AND ltrim(lat_long) LIKE '{%'
                     AND json_type(lat_long) = 'OBJECT'
                     AND json_type(lat_long, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER')
                     AND json_type(lat_long, '$.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER')
                THEN CAST(json_extract(lat_long, '$.lat') AS DOUBLE)
           END AS latitude_,
           CASE WHEN regexp_full_match(lat_long, '\s*[+-]?\d+(\.\d+)?\s*,\s*[+-]?\d+(\.\d+)?\s*')
                THEN CAST(trim(split_part(lat_long, ',', 2)) AS DOUBLE)
                WHEN coalesce(json_valid(lat_long), false) AND ltrim(lat_long) LIKE '{%'
                     AND json_type(lat_long) = 'OBJECT'
                     AND json_type(lat_long, '$.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER')
                     AND json_type(lat_long, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER')
                THEN CAST(json_extract(lat_long, '$.lon') AS DOUBLE)
           END AS longitude_
    FROM timed
), located AS (
    SELECT * EXCLUDE (latitude_, longitude_), latitude_ AS latitude, longitude_ AS longitude
    FROM located_raw
    WHERE isfinite(latitude_) AND isfinite(longitude_)
)
SELECT seq, dev_id, t AS time, latitude, longitude, coalesce(filllevel, fill_level) AS fill_level,
       temperature AS bin_temperature, battery, sensor_name
FROM located
WHERE t IS NOT NULL
