-- Cars silent for more than 24 hours before the newest reading.
WITH last AS (SELECT car_id, max(timestamp) AS last_ts FROM car_readings GROUP BY car_id),
ids AS (SELECT r.car_id, l.last_ts, max(r.id) AS last_id FROM car_readings r JOIN last l
        ON r.car_id = l.car_id AND r.timestamp = l.last_ts GROUP BY r.car_id, l.last_ts)
SELECT car_id, last_ts, last_id,
       (epoch_us((SELECT max(timestamp) FROM car_readings)) - epoch_us(last_ts)) / 3600000000.0 AS hours_silent
FROM ids WHERE (epoch_us((SELECT max(timestamp) FROM car_readings)) - epoch_us(last_ts)) / 3600000000.0 > 24
