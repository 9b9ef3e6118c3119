-- Availability per poll time.
SELECT timestamp, count(*) AS readings, count(DISTINCT car_id) AS cars,
       count(*) FILTER (WHERE available) AS available_readings,
       count(*) FILTER (WHERE available) / count(*) AS available_share
FROM car_readings GROUP BY timestamp
