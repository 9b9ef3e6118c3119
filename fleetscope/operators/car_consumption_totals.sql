-- Events, total consumption and event time span per car.
SELECT car_id, count(*) AS events, sum(consumption) AS total_consumption,
       min(curr_ts) AS first_event_ts, max(curr_ts) AS last_event_ts
FROM (SELECT car_id, id AS reading_id, prev_fuel - fuel AS consumption, prev_ts, timestamp AS curr_ts
FROM (SELECT *, lag(timestamp) OVER w AS prev_ts, lag(fuel) OVER w AS prev_fuel, lag(available) OVER w AS prev_available
      FROM car_readings WINDOW w AS (PARTITION BY car_id ORDER BY timestamp, id))
WHERE prev_available AND prev_fuel IS NOT NULL AND fuel IS NOT NULL AND prev_fuel - fuel > 0.1::DOUBLE) GROUP BY car_id
