-- Bin readings whose dev_id and sensor_name are present and not empty.
SELECT seq, dev_id, sensor_name
FROM bin_readings
WHERE dev_id IS NOT NULL AND dev_id <> '' AND sensor_name IS NOT NULL AND sensor_name <> ''
