-- Valid devices not in the registry, from their first valid reading.
WITH valid AS (
    SELECT * FROM bin_readings
    WHERE dev_id IS NOT NULL AND dev_id <> '' AND sensor_name IS NOT NULL AND sensor_name <> ''
), firsts AS (
    SELECT DISTINCT ON (dev_id) * FROM valid ORDER BY dev_id, seq
), fresh AS (
    SELECT * FROM firsts WHERE dev_id NOT IN (SELECT dev_id FROM bin_registry)
), loc_raw AS (
    SELECT *,
           CASE WHEN regexp_full_match(lat_long, '\s*[+-]?\d+(\.\d+)?\s*,\s*[+-]?\d+(\.\d+)?\s*')
                THEN CAST(trim(split_part(lat_long, ',', 1)) AS DOUBLE)
                WHEN coalesce(json_valid(lat_long), false) AND ltrim(lat_long) LIKE '{%'
                     AND json_type(lat_long) = 'OBJECT'
                     AND json_type(lat_long, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER')
                     AND json_type(lat_long, '$.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER')
                THEN CAST(json_extract(lat_long, '$.lat') AS DOUBLE)
           END AS latitude_,
           CASE WHEN regexp_full_match(lat_long, '\s*[+-]?\d+(\.\d+)?\s*,\s*[+-]?\d+(\.\d+)?\s*')
                THEN CAST(trim(split_part(lat_long, ',', 2)) AS DOUBLE)
                WHEN coalesce(json_valid(lat_long), false) AND ltrim(lat_long) LIKE '{%'
                     AND json_type(lat_long) = 'OBJECT'
                     AND json_type(lat_long, '$.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER')
                     AND json_type(lat_long, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER')
                THEN CAST(json_extract(lat_long, '$.lon') AS DOUBLE)
           END AS longitude_
    FROM fresh
), loc AS (
    SELECT * EXCLUDE (latitude_, longitude_), latitude_ AS latitude, longitude_ AS longitude
    FROM loc_raw
    WHERE isfinite(latitude_) AND isfinite(longitude_)
)
SELECT f.dev_id, f.sensor_name, l.latitude, l.longitude, f.seq AS first_seq
FROM fresh f LEFT JOIN loc l ON l.seq = f.seq
