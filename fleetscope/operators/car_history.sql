-- History of car 4077, oldest first.
SELECT row_number() OVER (ORDER BY timestamp, id) AS seq, id, timestamp, fuel, available
FROM car_readings WHERE car_id = 4077
