-- Bin readings with a usable position, as latitude and longitude doubles.
WITH located_raw AS (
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
    FROM bin_readings
), located AS (
    SELECT * EXCLUDE (latitude_, longitude_), latitude_ AS latitude, longitude_ AS longitude
    FROM located_raw
    WHERE isfinite(latitude_) AND isfinite(longitude_)
)
SELECT seq, dev_id, latitude, longitude
FROM located
