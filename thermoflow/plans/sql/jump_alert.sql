-- Consecutive valid readings of a sensor (arrival order) differing by at least 10 degrees.
WITH v AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)),
p AS (SELECT seq, id, temp, lag(temp) OVER (PARTITION BY id ORDER BY seq) AS previous FROM v)
SELECT seq, id, previous, temp AS current FROM p WHERE abs(temp - previous) >= 10.0
