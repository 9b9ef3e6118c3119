-- The five newest readings of the fleet.
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, id DESC) AS INTEGER) AS rank, id, timestamp, car_id,
       location, fuel, available, CASE WHEN available THEN 'available' ELSE 'unavailable' END AS status
FROM car_readings ORDER BY timestamp DESC, id DESC LIMIT 5
