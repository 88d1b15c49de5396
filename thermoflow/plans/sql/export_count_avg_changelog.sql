-- Per-sensor count and mean as withdraw/add messages.
WITH v AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)),
r AS (SELECT seq, id,
        count(*) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
        sum(temp) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
        sum(temp) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ps
      FROM v)
SELECT seq, true AS is_add, id, c AS cnt, s / c AS avg_temp FROM r
UNION ALL
SELECT seq, false AS is_add, id, c - 1 AS cnt, ps / (c - 1) AS avg_temp FROM r WHERE c > 1
