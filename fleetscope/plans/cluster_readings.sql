-- The clustered copy holds exactly the readings.
SELECT * FROM car_readings
