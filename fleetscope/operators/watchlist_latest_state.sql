-- Watched cars with their last reading.
WITH listed AS (SELECT car_id, count(*) AS times_listed, max(added_at) AS last_added_at FROM car_watchlist GROUP BY car_id),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY timestamp DESC, id DESC) AS rn
                        FROM car_readings) WHERE rn = 1)
SELECT l.car_id, times_listed, last_added_at, r.id AS last_id, r.timestamp AS last_ts, r.fuel, r.available, r.location
FROM listed l LEFT JOIN last r ON r.car_id = l.car_id
