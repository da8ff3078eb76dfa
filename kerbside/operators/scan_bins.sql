-- The batch job's eight-column view of bin history.
SELECT battery, dev_id, fill_level, filllevel, lat_long, sensor_name, temperature, time
FROM bin_readings
