-- Spans between a bin's readings, cut at the starts of local months (daylight saving ends 2024-04-06 16:00 UTC).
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
), spans AS (
    SELECT dev_id, fill, t AS since, lead(t) OVER (PARTITION BY dev_id ORDER BY t) AS until FROM fills
), months AS (
    SELECT CAST(m AS DATE) AS month, m - INTERVAL 11 HOUR AS starts,
           m + INTERVAL 1 MONTH - CASE WHEN m < TIMESTAMP '2024-04-01' THEN INTERVAL 11 HOUR
                                       ELSE INTERVAL 10 HOUR END AS ends
    FROM (SELECT unnest(generate_series(TIMESTAMP '2023-11-01', TIMESTAMP '2024-04-01', INTERVAL 1 MONTH)) AS m)
    UNION ALL SELECT DATE '2024-05-01', TIMESTAMP '2024-04-30 14:00:00', TIMESTAMP '2024-05-31 14:00:00'
), parts AS (
    SELECT dev_id, month, fill, epoch_us(least(until, ends)) - epoch_us(greatest(since, starts)) AS micros
    FROM spans JOIN months ON since < ends AND until > starts
)
SELECT dev_id, month, sum(micros) / 3.6e9 AS hours_known,
       coalesce(sum(micros) FILTER (fill >= 80), 0) / 3.6e9 AS hours_full
FROM parts GROUP BY ALL
