-- 10 s window count and mean per sensor over readings whose window was open on arrival (2 s watermark).
WITH v AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)),
w AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm,
             (floor(ts / 10)::BIGINT + 1) * 10 AS we FROM v)
SELECT id, to_timestamp(we) AS window_end, count(*) AS cnt, avg(temp) AS avg_temp
FROM w WHERE wm IS NULL OR we > wm GROUP BY id, we
