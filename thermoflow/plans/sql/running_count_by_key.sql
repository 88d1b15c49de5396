-- Each sensor's readings numbered in seq order.
SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM sensor_readings WHERE id IS NOT NULL
