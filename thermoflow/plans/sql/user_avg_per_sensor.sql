-- Mean temperature per sensor as sum over count.
WITH v AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp))
SELECT id, sum(temp) / count(temp) AS avg_temp FROM v GROUP BY id
