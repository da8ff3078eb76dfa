-- One bin history row per arrival number.
SELECT DISTINCT ON (seq) *
FROM bin_readings
