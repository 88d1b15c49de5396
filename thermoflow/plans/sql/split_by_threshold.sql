-- Valid readings routed high above 30 degrees, else low.
WITH v AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp))
SELECT seq, id, ts, temp, CASE WHEN temp > 30.0 THEN 'high' ELSE 'low' END AS route FROM v
