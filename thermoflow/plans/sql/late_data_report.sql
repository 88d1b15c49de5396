-- Readings per sensor and tag.
WITH v AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)),
w AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm_before,
             (floor(ts / 15)::BIGINT + 1) * 15 AS window_end FROM v),
t AS (SELECT *, CASE WHEN wm_before >= window_end + 60 THEN 'late'
                     WHEN wm_before >= window_end THEN 'refire' ELSE 'on_time' END AS tag FROM w)
SELECT id, count(*) FILTER (WHERE tag = 'on_time') AS n_on_time, count(*) FILTER (WHERE tag = 'refire') AS n_refire,
       count(*) FILTER (WHERE tag = 'late') AS n_late
FROM t GROUP BY id
