-- Watchlist rows with the car's last reading by then.
SELECT w.car_id, w.added_at, w.reason, r.id AS reading_id, r.timestamp AS reading_ts, r.fuel, r.available, r.location,
       date_diff('microsecond', r.timestamp, w.added_at) / 6e7 AS age_minutes
FROM car_watchlist w
LEFT JOIN LATERAL (SELECT * FROM car_readings c WHERE c.car_id = w.car_id AND c.timestamp <= w.added_at
                   ORDER BY c.timestamp DESC, c.id DESC LIMIT 1) r ON true
