-- Each reading with its car's previous reading in (timestamp, id) order.
SELECT car_id, id AS reading_id, prev_id, prev_ts, timestamp AS curr_ts, prev_fuel, fuel AS curr_fuel,
       prev_available, available AS curr_available
FROM (SELECT *, lag(id) OVER w AS prev_id, lag(timestamp) OVER w AS prev_ts,
             lag(fuel) OVER w AS prev_fuel, lag(available) OVER w AS prev_available
      FROM car_readings WINDOW w AS (PARTITION BY car_id ORDER BY timestamp, id))
WHERE prev_id IS NOT NULL
