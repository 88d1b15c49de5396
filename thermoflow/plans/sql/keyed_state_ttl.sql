-- Count since the last 600 s of silence, and last temperature, of sensors still held at the end.
WITH v AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)),
c AS (SELECT *, max(ts) OVER (ORDER BY seq) AS clock FROM v),
g AS (SELECT *, coalesce(clock - lag(clock) OVER (PARTITION BY id ORDER BY seq) >= 600, true) AS fresh FROM c),
e AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY id ORDER BY seq) AS life FROM g)
SELECT id, count(*) AS cnt, last(temp ORDER BY seq) AS last_temp FROM e
GROUP BY id, life HAVING (SELECT max(ts) FROM v) - max(clock) < 600
