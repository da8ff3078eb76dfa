-- Every bin reading's time, with a JSON-wrapped $date member unwrapped.
SELECT seq, time AS time_text, CASE WHEN NOT coalesce(json_valid(time), false) THEN time
                WHEN json_type(time) = 'OBJECT'
                     AND json_type(time, '$."$date"') IS NOT DISTINCT FROM 'VARCHAR'
                THEN json_extract_string(time, '$."$date"')
                ELSE time END AS unwrapped
FROM bin_readings
