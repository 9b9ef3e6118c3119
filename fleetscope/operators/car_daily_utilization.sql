-- Unavailable share per car and day.
SELECT car_id, CAST(timestamp AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE NOT available) AS unavailable_readings,
       count(*) FILTER (WHERE NOT available) / count(*) AS unavailable_share
FROM car_readings GROUP BY 1, 2
