-- Length of each valid reading's id in UTF-16 code units.
WITH v AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp))
SELECT seq, id, CAST(length(id) + length(regexp_replace(id, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS id_len FROM v
