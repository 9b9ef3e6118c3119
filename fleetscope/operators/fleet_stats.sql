-- Readings, time range and distinct cars.
SELECT count(*) AS total_readings, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       count(DISTINCT car_id) AS unique_cars FROM car_readings
