-- Readings, cars and polls per day.
SELECT CAST(timestamp AS DATE) AS day, count(*) AS readings, count(DISTINCT car_id) AS cars,
       count(DISTINCT timestamp) AS polls FROM car_readings GROUP BY 1
