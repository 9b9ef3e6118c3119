-- Readings with a smaller id holding a later time before them.
SELECT id, car_id, timestamp, max_earlier_ts, (epoch_us(max_earlier_ts) - epoch_us(timestamp)) / 1e6 AS delay_seconds
FROM (SELECT *, max(timestamp) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_ts
      FROM car_readings)
WHERE max_earlier_ts > timestamp
