-- Devices with two or more registry rows.
SELECT dev_id, CAST(count(*) AS BIGINT) AS registrations, min(id) AS first_id, max(id) AS last_id,
       CAST(count(DISTINCT (latitude, longitude)) AS BIGINT) AS positions
FROM bin_registry
GROUP BY dev_id
HAVING count(*) >= 2
