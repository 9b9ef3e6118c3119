-- Distinct cars, polls and available cars per reported zone and hour.
SELECT zone_id, date_trunc('hour', timestamp) AS hour, count(DISTINCT car_id) AS cars,
       count(DISTINCT timestamp) AS polls, count(DISTINCT car_id) FILTER (WHERE available) AS available_cars
FROM car_readings GROUP BY 1, 2
