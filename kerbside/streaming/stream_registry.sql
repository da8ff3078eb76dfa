-- The bin registry plus new valid devices from their first message by (partition, offset).
WITH msgs AS (
    SELECT partition, "offset", timestamp, value FROM feed_messages
    WHERE topic = 'bins' AND value IS NOT NULL AND coalesce(json_valid(value), false)
      AND json_type(value) = 'OBJECT'
), rec AS (
    SELECT partition, "offset", timestamp,
           json_extract_string(value, '$.dev_id') AS dev_id,
           json_extract_string(value, '$.time') AS time,
           CAST(json_extract(value, '$.temperature') AS DOUBLE) AS temperature,
           CAST(json_extract(value, '$.distance') AS BIGINT) AS distance,
           CAST(json_extract(value, '$.filllevel') AS DOUBLE) AS filllevel,
           CAST(json_extract(value, '$.battery') AS DOUBLE) AS battery,
           json_extract_string(value, '$.sensor_name') AS sensor_name,
           CAST(json_extract(value, '$.fill_level') AS DOUBLE) AS fill_level,
           CAST(json_extract(value, '$.lat_long.lat') AS DOUBLE) AS latitude,
           CAST(json_extract(value, '$.lat_long.lon') AS DOUBLE) AS longitude
    FROM msgs
),
valid AS (
    SELECT * FROM rec
    WHERE dev_id IS NOT NULL AND dev_id <> '' AND sensor_name IS NOT NULL AND sensor_name <> ''
), firsts AS (
    SELECT DISTINCT ON (dev_id) * FROM valid ORDER BY dev_id, partition, "offset"
)
SELECT id, dev_id, sensor_name, latitude, longitude, true AS registered FROM bin_registry
UNION ALL
SELECT NULL, dev_id, sensor_name, latitude, longitude, false
FROM firsts WHERE dev_id NOT IN (SELECT dev_id FROM bin_registry WHERE dev_id IS NOT NULL)
