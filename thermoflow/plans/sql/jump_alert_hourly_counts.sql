-- Jump alerts per sensor and UTC hour of the alerting reading.
WITH v AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)),
p AS (SELECT id, ts, temp, lag(temp) OVER (PARTITION BY id ORDER BY seq) AS previous FROM v)
SELECT id, to_timestamp(floor(ts / 3600)::BIGINT * 3600) AS window_start, count(*) AS n_alerts
FROM p WHERE abs(temp - previous) >= 10.0 GROUP BY 1, 2
