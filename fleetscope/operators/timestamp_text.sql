-- ISO text of each reading's time.
SELECT id, regexp_replace(strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%f'), '\.000000$', '') AS ts_text FROM car_readings
