-- Lowest non-late reading per sensor and 15 s window, ties to the smallest seq.
WITH v AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)),
w AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm_before,
             (floor(ts / 15)::BIGINT + 1) * 15 AS window_end FROM v),
t AS (SELECT *, CASE WHEN wm_before >= window_end + 60 THEN 'late'
                     WHEN wm_before >= window_end THEN 'refire' ELSE 'on_time' END AS tag FROM w),
r AS (SELECT *, row_number() OVER (PARTITION BY id, window_end ORDER BY temp, seq) AS rn FROM t WHERE tag <> 'late')
SELECT id, to_timestamp(window_end - 15) AS window_start, to_timestamp(window_end) AS window_end, seq, ts, temp
FROM r WHERE rn = 1
