-- One timer per sensor and time ts + 10, with the number of readings registering it.
WITH v AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp))
SELECT id, ts + 10 AS fire_at, count(*) AS registrations FROM v GROUP BY id, ts + 10
