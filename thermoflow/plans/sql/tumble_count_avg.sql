-- Count and mean per sensor and 10 s window.
WITH v AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp))
SELECT id, to_timestamp((floor(ts / 10)::BIGINT + 1) * 10) AS window_end, count(*) AS cnt, avg(temp) AS avg_temp
FROM v GROUP BY id, floor(ts / 10)::BIGINT
