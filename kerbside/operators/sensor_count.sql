-- Distinct bin device ids, a missing id counting as one value.
SELECT CAST(count(*) AS BIGINT) AS sensors
FROM (SELECT DISTINCT dev_id FROM bin_readings)
