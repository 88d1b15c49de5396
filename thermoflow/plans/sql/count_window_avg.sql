-- On every second reading of a sensor, the mean of its last ten.
WITH v AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)),
n AS (SELECT id, row_number() OVER w AS n, avg(temp) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg_temp
      FROM v WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT id, n, avg_temp FROM n WHERE n % 2 = 0
