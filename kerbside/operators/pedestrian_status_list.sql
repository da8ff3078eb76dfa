-- Newest counter message per device and region, count parsed from text.
WITH timed_u AS (
    SELECT *, CASE WHEN NOT coalesce(json_valid(datetime), false) THEN datetime
                WHEN json_type(datetime) = 'OBJECT'
                     AND json_type(datetime, '$."$date"') IS NOT DISTINCT FROM 'VARCHAR'
                THEN json_extract_string(datetime, '$."$date"')
                ELSE datetime END AS u
    FROM footfall_events WHERE dev_id IS NOT NULL AND region IS NOT NULL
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
    SELECT *, row_number() OVER (PARTITION BY dev_id, region ORDER BY t DESC NULLS LAST, seq DESC) AS rn
    FROM timed
)
SELECT dev_id AS id, region, t AS lastEdit,
       CASE WHEN regexp_full_match(trim(numVisitors), '[+-]?\d+(\.\d+)?')
            THEN CAST(regexp_extract(trim(numVisitors), '^([+-]?\d+)', 1) AS BIGINT) END AS numVisitors
FROM ranked
WHERE rn = 1
