-- Per station and UTC hour: distinct readings and temperature, wind and rain figures.
WITH timed_u AS (
    SELECT *, CASE WHEN NOT coalesce(json_valid(time), false) THEN time
                WHEN json_type(time) = 'OBJECT'
                     AND json_type(time, '$."$date"') IS NOT DISTINCT FROM 'VARCHAR'
                THEN json_extract_string(time, '$."$date"')
                ELSE time END AS u
    FROM weather_readings
    WHERE dev_id IS NOT NULL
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
), rows AS (
    SELECT DISTINCT seq, dev_id, t, airtemp, windspeed, gustspeed, precipitation
    FROM timed WHERE t IS NOT NULL
)
SELECT dev_id, date_trunc('hour', t) AS hour, CAST(count(*) AS BIGINT) AS readings,
       min(airtemp) AS airtemp_min, avg(airtemp) AS airtemp_mean, max(airtemp) AS airtemp_max,
       avg(windspeed) AS windspeed_mean, max(gustspeed) AS gustspeed_max,
       max(precipitation) AS precipitation_max
FROM rows
GROUP BY dev_id, date_trunc('hour', t)
