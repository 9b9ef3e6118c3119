-- Maximal runs of consecutive unavailable readings per car.
WITH s AS (SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY timestamp, id)
                     - row_number() OVER (PARTITION BY car_id, available ORDER BY timestamp, id) AS run
           FROM car_readings)
SELECT car_id, arg_min(id, (timestamp, id)) AS first_id, arg_max(id, (timestamp, id)) AS last_id,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts, count(*) AS readings
FROM s WHERE NOT available GROUP BY car_id, run
