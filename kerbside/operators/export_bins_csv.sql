-- Raw bin history without the secondary fill_level column.
SELECT seq, dev_id, time, temperature, distance, filllevel, battery, lat_long, sensor_name
FROM bin_readings
