-- First registry row of the busiest bin.
SELECT id, dev_id, sensor_name, latitude, longitude
FROM bin_registry
WHERE dev_id = 'lvl7-1a9599'
ORDER BY id
LIMIT 1
