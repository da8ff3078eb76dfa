-- Pedestrian history with a valid time, count >= 0, at or before the local cutoff.
WITH timed_u AS (
    SELECT *, CASE WHEN NOT coalesce(json_valid(datetime), false) THEN datetime
                WHEN json_type(datetime) = 'OBJECT'
                     AND json_type(datetime, '$."$date"') IS NOT DISTINCT FROM 'VARCHAR'
                THEN json_extract_string(datetime, '$."$date"')
                ELSE datetime END AS u
    FROM footfall_history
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
clean AS (
    SELECT t AS datetime, CAST(hour(timezone('Australia/Melbourne', timezone('UTC', t))) AS INTEGER) AS local_hour,
           region, numvisitors
    FROM timed
    WHERE t IS NOT NULL AND numvisitors >= 0 AND t <= TIMESTAMP '2024-02-29 13:00:00'
)
SELECT datetime, local_hour, region, numvisitors FROM clean
