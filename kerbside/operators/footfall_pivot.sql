-- The footfall profile with one column per local hour.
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
),
profile AS (SELECT region, local_hour, avg(numvisitors) AS m FROM clean GROUP BY ALL)
SELECT region,
       max(m) FILTER (WHERE local_hour = 0) AS h0, max(m) FILTER (WHERE local_hour = 1) AS h1, max(m) FILTER (WHERE local_hour = 2) AS h2, max(m) FILTER (WHERE local_hour = 3) AS h3, max(m) FILTER (WHERE local_hour = 4) AS h4, max(m) FILTER (WHERE local_hour = 5) AS h5, max(m) FILTER (WHERE local_hour = 6) AS h6, max(m) FILTER (WHERE local_hour = 7) AS h7, max(m) FILTER (WHERE local_hour = 8) AS h8, max(m) FILTER (WHERE local_hour = 9) AS h9, max(m) FILTER (WHERE local_hour = 10) AS h10, max(m) FILTER (WHERE local_hour = 11) AS h11, max(m) FILTER (WHERE local_hour = 12) AS h12, max(m) FILTER (WHERE local_hour = 13) AS h13, max(m) FILTER (WHERE local_hour = 14) AS h14, max(m) FILTER (WHERE local_hour = 15) AS h15, max(m) FILTER (WHERE local_hour = 16) AS h16, max(m) FILTER (WHERE local_hour = 17) AS h17, max(m) FILTER (WHERE local_hour = 18) AS h18, max(m) FILTER (WHERE local_hour = 19) AS h19, max(m) FILTER (WHERE local_hour = 20) AS h20, max(m) FILTER (WHERE local_hour = 21) AS h21, max(m) FILTER (WHERE local_hour = 22) AS h22, max(m) FILTER (WHERE local_hour = 23) AS h23
FROM profile
GROUP BY region
