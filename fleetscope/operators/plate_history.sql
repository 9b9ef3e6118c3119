-- Normalized plates per car.
SELECT car_id, upper(regexp_replace(reg_plate, '\s', '', 'g')) AS plate_key, count(*) AS readings,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM car_readings WHERE reg_plate IS NOT NULL GROUP BY 1, 2
