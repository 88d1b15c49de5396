-- 15 s window counts per sensor over readings whose window was open on arrival (no delay).
WITH v AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)),
w AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
             (floor(ts / 15)::BIGINT + 1) * 15 AS we FROM v)
SELECT id, to_timestamp(we - 15) AS window_start, to_timestamp(we) AS window_end, count(*) AS cnt
FROM w WHERE wm IS NULL OR we > wm GROUP BY id, we
