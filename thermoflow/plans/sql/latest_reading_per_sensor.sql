-- Each sensor's valid reading with the largest seq.
WITH v AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp))
SELECT id, arg_max(seq, seq) AS seq, arg_max(ts, seq) AS ts, arg_max(temp, seq) AS temp FROM v GROUP BY id
