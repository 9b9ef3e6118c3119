-- Rows failing each data-quality check.
WITH t AS (SELECT *, regexp_replace(lat, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS la,
                     regexp_replace(lng, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS lo FROM car_readings),
f AS (SELECT *, regexp_full_match(la, '[+-]?[0-9]+(\.[0-9]+)?') AS pla, regexp_full_match(lo, '[+-]?[0-9]+(\.[0-9]+)?') AS plo FROM t),
late AS (SELECT count(*) AS n FROM (SELECT timestamp, max(timestamp) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM car_readings) WHERE m > timestamp),
rep AS (SELECT coalesce(sum(n), 0) AS n FROM (SELECT count(*) AS n FROM car_readings GROUP BY car_id, timestamp HAVING count(*) >= 2)),
total AS (SELECT count(*) AS n FROM car_readings)
SELECT check_name, failing, (SELECT n FROM total) AS total FROM (
  SELECT 'fuel_null' AS check_name, count(*) FILTER (WHERE fuel IS NULL) AS failing FROM f
  UNION ALL SELECT 'fuel_out_of_range', count(*) FILTER (WHERE fuel < 0 OR fuel > 100) FROM f
  UNION ALL SELECT 'range_null', count(*) FILTER (WHERE range IS NULL) FROM f
  UNION ALL SELECT 'position_missing', count(*) FILTER (WHERE lat IS NULL OR lng IS NULL) FROM f
  UNION ALL SELECT 'position_unparsable', count(*) FILTER (WHERE lat IS NOT NULL AND lng IS NOT NULL AND NOT (pla AND plo)) FROM f
  UNION ALL SELECT 'position_zero', count(*) FILTER (WHERE pla AND plo AND TRY_CAST(la AS DOUBLE) = 0 AND TRY_CAST(lo AS DOUBLE) = 0) FROM f
  UNION ALL SELECT 'location_blank', count(*) FILTER (WHERE location IS NULL OR regexp_replace(location, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') = '') FROM f
  UNION ALL SELECT 'plate_missing', count(*) FILTER (WHERE reg_plate IS NULL) FROM f
  UNION ALL SELECT 'last_update_missing', count(*) FILTER (WHERE last_update IS NULL) FROM f
  UNION ALL SELECT 'repeated_listing', (SELECT n FROM rep)
  UNION ALL SELECT 'late_row', (SELECT n FROM late))
