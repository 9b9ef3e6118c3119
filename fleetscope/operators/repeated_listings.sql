-- Cars listed more than once in one poll, and whether the copies differ.
SELECT car_id, timestamp, count(*) AS readings, min(id) AS min_id, max(id) AS max_id,
       count(DISTINCT (lat, lng, location, zone_id, model_id, reg_plate, side_number, fuel, range, available,
                       last_update)) > 1 AS differing
FROM car_readings GROUP BY car_id, timestamp HAVING count(*) >= 2
