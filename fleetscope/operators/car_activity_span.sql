-- Per-car counts and time span.
SELECT car_id, count(*) AS readings, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       count(*) FILTER (WHERE available) AS available_readings,
       count(*) FILTER (WHERE fuel IS NULL) AS null_fuel_readings
FROM car_readings GROUP BY car_id
