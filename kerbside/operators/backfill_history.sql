-- Portal export rows after as_of minus three months, loaded only into an empty history.
WITH timed_u AS (
    SELECT *, CASE WHEN NOT coalesce(json_valid(time), false) THEN time
                WHEN json_type(time) = 'OBJECT'
                     AND json_type(time, '$."$date"') IS NOT DISTINCT FROM 'VARCHAR'
                THEN json_extract_string(time, '$."$date"')
                ELSE time END AS u
    FROM bin_backfill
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
SELECT nullif(dev_id, '') AS dev_id, t AS time, CASE WHEN regexp_full_match(trim(battery), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(battery) AS DOUBLE) END AS battery,
       CASE WHEN regexp_full_match(trim(fill_level), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(fill_level) AS DOUBLE) END AS fill_level, CASE WHEN regexp_full_match(trim(filllevel), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(filllevel) AS DOUBLE) END AS filllevel,
       CASE WHEN isfinite(la) AND isfinite(lo) THEN la END AS latitude,
       CASE WHEN isfinite(la) AND isfinite(lo) THEN lo END AS longitude,
       nullif(sensor_name, '') AS sensor_name, CASE WHEN regexp_full_match(trim(temperature), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(temperature) AS DOUBLE) END AS temperature
FROM (SELECT *, CASE WHEN regexp_full_match(lat_long, '\s*[+-]?\d+(\.\d+)?\s*,\s*[+-]?\d+(\.\d+)?\s*')
                THEN CAST(trim(split_part(lat_long, ',', 1)) AS DOUBLE)
                WHEN coalesce(json_valid(lat_long), false) AND ltrim(lat_long) LIKE '{%'
                     AND json_type(lat_long) = 'OBJECT'
                     AND json_type(lat_long, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER')
                     AND json_type(lat_long, '$.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER')
                THEN CAST(json_extract(lat_long, '$.lat') AS DOUBLE)
           END AS la,
                CASE WHEN regexp_full_match(lat_long, '\s*[+-]?\d+(\.\d+)?\s*,\s*[+-]?\d+(\.\d+)?\s*')
                THEN CAST(trim(split_part(lat_long, ',', 2)) AS DOUBLE)
                WHEN coalesce(json_valid(lat_long), false) AND ltrim(lat_long) LIKE '{%'
                     AND json_type(lat_long) = 'OBJECT'
                     AND json_type(lat_long, '$.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER')
                     AND json_type(lat_long, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER')
                THEN CAST(json_extract(lat_long, '$.lon') AS DOUBLE)
           END AS lo FROM timed)
WHERE t > TIMESTAMP '2024-02-01 00:00:00' AND NOT EXISTS (SELECT 1 FROM bin_readings)
