-- Histories of watched cars, numbered per car.
SELECT row_number() OVER (PARTITION BY car_id ORDER BY timestamp, id) AS seq, id, timestamp, car_id, lat, lng,
       location, zone_id, model_id, reg_plate, side_number, fuel, range, available, last_update
FROM car_readings WHERE car_id IN (SELECT car_id FROM car_watchlist)
