-- Every reading's 1-based rank in seq order.
SELECT seq, row_number() OVER (ORDER BY seq) AS n FROM sensor_readings
