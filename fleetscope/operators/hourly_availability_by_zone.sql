-- Availability per reported zone and hour.
SELECT zone_id, date_trunc('hour', timestamp) AS hour, count(*) AS readings,
       count(*) FILTER (WHERE available) AS available_readings,
       count(*) FILTER (WHERE available) / count(*) AS available_share
FROM car_readings GROUP BY 1, 2
