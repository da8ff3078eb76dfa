-- Falls of at least 30 points between a bin's consecutive valid fills, and the hours between them.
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
), fills AS (
    SELECT dev_id, t, arg_max(coalesce(filllevel, fill_level), seq) AS fill
    FROM timed
    WHERE dev_id IS NOT NULL AND t IS NOT NULL AND coalesce(filllevel, fill_level) BETWEEN 0 AND 100
    GROUP BY dev_id, t
), pairs AS (
    SELECT *, lag(t) OVER w AS last_full, lag(fill) OVER w AS fill_before
    FROM fills WINDOW w AS (PARTITION BY dev_id ORDER BY t)
)
SELECT dev_id, t AS emptied_by, last_full, fill_before, fill AS fill_after,
       (epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY dev_id ORDER BY t))) / 3.6e9 AS hours_since_last
FROM pairs
WHERE fill_before - fill >= 30
