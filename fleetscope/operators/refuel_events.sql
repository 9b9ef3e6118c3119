-- Rises in fuel of more than five points between consecutive readings.
SELECT car_id, id AS reading_id, prev_ts, timestamp AS curr_ts, prev_fuel, fuel AS curr_fuel, fuel - prev_fuel AS added
FROM (SELECT *, lag(timestamp) OVER w AS prev_ts, lag(fuel) OVER w AS prev_fuel
      FROM car_readings WINDOW w AS (PARTITION BY car_id ORDER BY timestamp, id))
WHERE prev_fuel IS NOT NULL AND fuel IS NOT NULL AND fuel - prev_fuel > 5.0::DOUBLE
