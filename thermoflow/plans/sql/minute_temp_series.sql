-- The latest reading of the last ten minutes, per sensor and full minute.
WITH v AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)),
m AS (SELECT v.*, unnest(range(ceil(ts / 60)::BIGINT * 60, ts + 600, 60)) AS minute_ts FROM v)
SELECT id, minute_ts, temp, minute_ts - ts AS age_s FROM m
WHERE minute_ts <= (SELECT max(ts) FROM v)
QUALIFY row_number() OVER (PARTITION BY id, minute_ts ORDER BY ts DESC, seq DESC) = 1
