-- The batch job's eighteen-column view of weather history.
SELECT airtemp, atmosphericpressure, battery, command, dev_id, gustspeed, lat_long, precipitation,
       relativehumidity, rtc, sensor_name, solar, solarpanel, strikes, time, vapourpressure,
       winddirection, windspeed
FROM weather_readings
