-- Lowest reading per sensor and 15 s window, ties to the smallest seq.
WITH v AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)),
r AS (SELECT *, floor(ts / 15)::BIGINT AS k, row_number() OVER (PARTITION BY id, floor(ts / 15)::BIGINT ORDER BY temp, seq) AS rn FROM v)
SELECT id, to_timestamp(k * 15) AS window_start, to_timestamp((k + 1) * 15) AS window_end, seq, ts, temp FROM r WHERE rn = 1
