-- Normalized plates reported for more than one car.
SELECT upper(regexp_replace(reg_plate, '\s', '', 'g')) AS plate_key, count(DISTINCT car_id) AS cars, count(*) AS readings
FROM car_readings WHERE reg_plate IS NOT NULL GROUP BY 1 HAVING count(DISTINCT car_id) >= 2
