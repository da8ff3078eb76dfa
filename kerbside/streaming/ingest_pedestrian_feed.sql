-- Decoded counter messages from the pedestrian_data topic.
WITH msgs AS (
    SELECT partition, "offset", timestamp, value FROM feed_messages
    WHERE topic = 'pedestrian_data' AND value IS NOT NULL AND coalesce(json_valid(value), false)
      AND json_type(value) = 'OBJECT'
), rec AS (
    SELECT partition, "offset", timestamp,
           json_extract_string(value, '$.dev_id') AS dev_id,
           json_extract_string(value, '$.region') AS region,
           json_extract_string(value, '$.datetime') AS datetime,
           CASE WHEN json_type(value, '$.numVisitors') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(value, '$.numVisitors') AS BIGINT) END AS num_visitors
    FROM msgs
), timed_u AS (
    SELECT *, CASE WHEN NOT coalesce(json_valid(datetime), false) THEN datetime
                WHEN json_type(datetime) = 'OBJECT'
                     AND json_type(datetime, '$."$date"') IS NOT DISTINCT FROM 'VARCHAR'
                THEN json_extract_string(datetime, '$."$date"')
                ELSE datetime END AS u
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
SELECT partition, "offset", dev_id, region, datetime AS datetime_text, t AS datetime, num_visitors,
       CAST(t AS DATE) AS event_date
FROM timed
