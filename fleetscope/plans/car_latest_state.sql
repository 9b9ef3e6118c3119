-- Each car's last reading by (timestamp, id).
SELECT car_id, id, timestamp, lat, lng, location, zone_id, model_id, reg_plate, side_number, fuel, range, available, last_update
FROM (SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY timestamp DESC, id DESC) AS rn FROM car_readings) WHERE rn = 1
