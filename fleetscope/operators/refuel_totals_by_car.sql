-- Refuels of more than five points per car, fuel added and last refuel time.
SELECT car_id, count(*) AS refuels, sum(fuel - prev_fuel) AS total_added, max(timestamp) AS last_refuel_ts
FROM (SELECT *, lag(fuel) OVER (PARTITION BY car_id ORDER BY timestamp, id) AS prev_fuel FROM car_readings)
WHERE prev_fuel IS NOT NULL AND fuel IS NOT NULL AND fuel - prev_fuel > 5.0::DOUBLE
GROUP BY car_id
