-- Bin status joined to each bin's first registry row.
WITH timed_u AS (
    SELECT *, CASE WHEN NOT coalesce(json_valid(time), false) THEN time
                WHEN json_type(time) = 'OBJECT'
                     AND json_type(time, '$."$date"') IS NOT DISTINCT FROM 'VARCHAR'
                THEN json_extract_string(time, '$."$date"')
                ELSE time END AS u
    FROM bin_readings WHERE dev_id IS NOT NULL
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
    SELECT *, row_number() OVER (PARTITION BY dev_id ORDER BY t DESC NULLS LAST, seq DESC) AS rn
    FROM timed
), reg AS (
    SELECT *, row_number() OVER (PARTITION BY dev_id ORDER BY id) AS rn FROM bin_registry
)
SELECT s.dev_id AS id, s.t AS lastEdit, s.battery, s.filllevel AS fillLevel, s.temperature,
       r.latitude, r.longitude, r.sensor_name AS sensorName
FROM ranked s JOIN reg r ON r.dev_id = s.dev_id AND r.rn = 1
WHERE s.rn = 1
