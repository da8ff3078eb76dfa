-- Merged fill (filllevel first) of bin readings, kept when within 0..100.
SELECT seq, dev_id, coalesce(filllevel, fill_level) AS fill_level, temperature AS bin_temperature
FROM bin_readings
WHERE coalesce(filllevel, fill_level) BETWEEN 0 AND 100
