-- Numeric coordinates from the text ones.
WITH t AS (SELECT id, car_id,
                  regexp_replace(lat, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS la,
                  regexp_replace(lng, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS lo FROM car_readings),
c AS (SELECT id, car_id,
             CASE WHEN length(la) - length(replace(la, ',', '')) = 1 THEN replace(la, ',', '.') ELSE la END AS la,
             CASE WHEN length(lo) - length(replace(lo, ',', '')) = 1 THEN replace(lo, ',', '.') ELSE lo END AS lo FROM t),
v AS (SELECT id, car_id, la, lo, coalesce(regexp_full_match(la, '[+-]?[0-9]+(\.[0-9]+)?')
                 AND regexp_full_match(lo, '[+-]?[0-9]+(\.[0-9]+)?'), false) AS plain FROM c),
d AS (SELECT id, car_id, plain, CASE WHEN plain THEN TRY_CAST(la AS DOUBLE) END AS x, CASE WHEN plain THEN TRY_CAST(lo AS DOUBLE) END AS y FROM v)
SELECT id, car_id,
       CASE WHEN plain AND NOT (x = 0 AND y = 0) AND x BETWEEN -90 AND 90 AND y BETWEEN -180 AND 180 THEN x END AS lat_deg,
       CASE WHEN plain AND NOT (x = 0 AND y = 0) AND x BETWEEN -90 AND 90 AND y BETWEEN -180 AND 180 THEN y END AS lng_deg
FROM d
