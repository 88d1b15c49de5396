-- Sessions of readings at most 60 s apart per sensor, built over distinct (id, ts) so the order has no ties.
WITH v AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)),
d AS (SELECT id, ts, count(*) AS n FROM v GROUP BY id, ts),
g AS (SELECT id, ts, n, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts) <= 60 THEN 0 ELSE 1 END AS new_s FROM d),
s AS (SELECT id, ts, n, sum(new_s) OVER (PARTITION BY id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT id, to_timestamp(min(ts)) AS session_start, to_timestamp(max(ts) + 60) AS session_end, CAST(sum(n) AS BIGINT) AS cnt
FROM s GROUP BY id, sid
