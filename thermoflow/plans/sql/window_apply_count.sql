-- Count and temperatures (by seq) per sensor and 15 s window.
WITH v AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp))
SELECT id, to_timestamp(floor(ts / 15)::BIGINT * 15) AS window_start,
       to_timestamp((floor(ts / 15)::BIGINT + 1) * 15) AS window_end, count(*) AS cnt, list(temp ORDER BY seq) AS temps
FROM v GROUP BY id, floor(ts / 15)::BIGINT
