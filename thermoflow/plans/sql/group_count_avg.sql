-- Count and mean temperature per sensor.
WITH v AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp))
SELECT id, count(*) AS cnt, avg(temp) AS avg_temp FROM v GROUP BY id
