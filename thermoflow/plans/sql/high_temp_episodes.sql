-- Unbroken runs of readings above 30 degrees per sensor, by gaps between two row numbers.
WITH v AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)),
n AS (SELECT *, temp > 30 AS high, lead(ts) OVER k AS next_ts,
             row_number() OVER k - row_number() OVER (PARTITION BY id, temp > 30 ORDER BY ts, seq) AS g
      FROM v WINDOW k AS (PARTITION BY id ORDER BY ts, seq))
SELECT first(seq ORDER BY ts, seq) AS first_seq, id, min(ts) AS started_at, last(next_ts ORDER BY ts, seq) AS ended_at,
       count(*) AS cnt, max(temp) AS max_temp
FROM n WHERE high GROUP BY id, g
