-- Moves between consecutive readings by normalized address text.
WITH k AS (SELECT *, nullif(lower(trim(regexp_replace(nfc_normalize(location), '\s+', ' ', 'g'))), '') AS lkey
           FROM car_readings),
p AS (SELECT *, lag(timestamp) OVER w AS prev_ts, lag(location) OVER w AS prev_location, lag(lkey) OVER w AS prev_lkey,
             lag(id) OVER w AS prev_id
      FROM k WINDOW w AS (PARTITION BY car_id ORDER BY timestamp, id))
SELECT car_id, id AS reading_id, prev_ts, timestamp AS curr_ts, prev_location, location AS curr_location
FROM p WHERE prev_id IS NOT NULL AND prev_lkey IS NOT NULL AND lkey IS NOT NULL AND prev_lkey <> lkey
