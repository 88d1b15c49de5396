-- Count, min, max and mean per sensor and UTC hour.
WITH v AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp))
SELECT id, to_timestamp(floor(ts / 3600)::BIGINT * 3600) AS window_start, count(*) AS cnt,
       min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS avg_temp
FROM v GROUP BY id, floor(ts / 3600)::BIGINT
