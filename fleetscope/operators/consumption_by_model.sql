-- Consumption per model of the later reading.
SELECT r.model_id, count(*) AS events, count(DISTINCT e.car_id) AS cars, sum(consumption) AS total_consumption
FROM (SELECT car_id, id AS reading_id, prev_fuel - fuel AS consumption, prev_ts, timestamp AS curr_ts
FROM (SELECT *, lag(timestamp) OVER w AS prev_ts, lag(fuel) OVER w AS prev_fuel, lag(available) OVER w AS prev_available
      FROM car_readings WINDOW w AS (PARTITION BY car_id ORDER BY timestamp, id))
WHERE prev_available AND prev_fuel IS NOT NULL AND fuel IS NOT NULL AND prev_fuel - fuel > 0.1::DOUBLE) e JOIN car_readings r ON r.id = e.reading_id GROUP BY r.model_id
