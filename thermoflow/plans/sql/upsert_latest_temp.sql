-- sensor_temp after merging each sensor's latest valid temperature.
WITH v AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)),
l AS (SELECT id, arg_max(temp, seq) AS t FROM v GROUP BY id)
SELECT coalesce(s.id, l.id) AS id, CASE WHEN l.id IS NOT NULL THEN l.t ELSE s.temp END AS temp
FROM sensor_temp s FULL OUTER JOIN l ON s.id = l.id
