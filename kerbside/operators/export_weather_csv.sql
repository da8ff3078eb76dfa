-- Raw weather history, every column.
SELECT * FROM weather_readings
