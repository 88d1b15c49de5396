-- All valid temperatures per sensor in seq order.
WITH v AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp))
SELECT id, list(temp ORDER BY seq) AS temps FROM v GROUP BY id
