-- Consumption events of the first ten cars with more than one reading.
SELECT e.* FROM (SELECT car_id, id AS reading_id, prev_fuel - fuel AS consumption, prev_ts, timestamp AS curr_ts
FROM (SELECT *, lag(timestamp) OVER w AS prev_ts, lag(fuel) OVER w AS prev_fuel, lag(available) OVER w AS prev_available
      FROM car_readings WINDOW w AS (PARTITION BY car_id ORDER BY timestamp, id))
WHERE prev_available AND prev_fuel IS NOT NULL AND fuel IS NOT NULL AND prev_fuel - fuel > 0.1::DOUBLE) e
WHERE car_id IN (SELECT car_id FROM car_readings GROUP BY car_id HAVING count(*) >= 2 ORDER BY car_id LIMIT 10)
