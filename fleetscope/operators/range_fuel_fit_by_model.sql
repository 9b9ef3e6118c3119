-- Least-squares fit of range on fuel per model.
SELECT model_id, count(*) AS n, regr_slope(range, fuel) AS slope, regr_intercept(range, fuel) AS intercept,
       CASE WHEN var_pop(fuel) > 0 AND var_pop(range) > 0 THEN regr_r2(range, fuel) END AS r2
FROM car_readings WHERE model_id IS NOT NULL AND fuel IS NOT NULL AND range IS NOT NULL AND fuel BETWEEN 0 AND 100
GROUP BY model_id
