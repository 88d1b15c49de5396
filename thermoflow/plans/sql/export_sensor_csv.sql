-- sensor_1's (id, temperature) rows as stored.
SELECT id, temp AS temperature FROM sensor_readings WHERE id = 'sensor_1'
