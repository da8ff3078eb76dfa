-- Per bin with fault codes: distinct readings, fault readings, newest fault time.
WITH rows AS (SELECT DISTINCT ON (seq) * FROM bin_readings WHERE dev_id IS NOT NULL),
timed_u AS (
    SELECT *, CASE WHEN NOT coalesce(json_valid(time), false) THEN time
                WHEN json_type(time) = 'OBJECT'
                     AND json_type(time, '$."$date"') IS NOT DISTINCT FROM 'VARCHAR'
                THEN json_extract_string(time, '$."$date"')
                ELSE time END AS u
    FROM rows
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
marked AS (
    SELECT dev_id, t,
           coalesce(distance = 65535 OR filllevel = 255 OR fill_level = -8877, false) AS fault
    FROM timed
)
SELECT dev_id, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE fault) AS BIGINT) AS fault_readings,
       max(t) FILTER (WHERE fault) AS last_fault_time
FROM marked
GROUP BY dev_id
HAVING count(*) FILTER (WHERE fault) > 0
