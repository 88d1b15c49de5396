-- Readings of sensor_1 exactly, as stored.
SELECT seq, id, temp FROM sensor_readings WHERE id = 'sensor_1'
