-- Windows whose published count (2 s watermark) lacks readings, with their complete values.
WITH v AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)),
w AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm,
             (floor(ts / 10)::BIGINT + 1) * 10 AS we FROM v),
p AS (SELECT id, we, count(*) AS cnt, avg(temp) AS mean FROM w WHERE wm IS NULL OR we > wm GROUP BY id, we),
c AS (SELECT id, we, count(*) AS cnt, avg(temp) AS mean FROM w GROUP BY id, we)
SELECT c.id, to_timestamp(c.we) AS window_end, coalesce(p.cnt, 0) AS published_cnt, p.mean AS published_avg,
       c.cnt AS complete_cnt, c.mean AS complete_avg
FROM c LEFT JOIN p ON c.id = p.id AND c.we = p.we WHERE c.cnt > coalesce(p.cnt, 0)
