-- Count and mean of each reading and the two before it per sensor, in (ts, seq) order.
WITH v AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp))
SELECT seq, id, ts,
  count(*) OVER w AS cnt, avg(temp) OVER w AS avg_temp
FROM v WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
