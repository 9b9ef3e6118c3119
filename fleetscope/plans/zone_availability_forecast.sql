-- Shares per zone and hour of the week, drawn towards the zone's and the fleet's, against the last seven days.
WITH r AS (SELECT *, timestamp::DATE > (SELECT max(timestamp)::DATE - 7 FROM car_readings) AS held_out,
                  dayofweek(timestamp) * 24 + hour(timestamp) AS week_hour FROM car_readings),
train AS (SELECT zone_id, week_hour, available::INT AS free FROM r WHERE NOT held_out),
fleet AS (SELECT avg(free) AS share FROM train HAVING count(*) > 0),
fleet_hours AS (SELECT week_hour, (sum(free) + 200 * any_value(share)) / (count(*) + 200) AS share
                FROM train, fleet GROUP BY week_hour),
zones AS (SELECT zone_id, (sum(free) + 200 * any_value(share)) / (count(*) + 200) AS share
          FROM train, fleet WHERE zone_id IS NOT NULL GROUP BY zone_id),
zone_hours AS (SELECT zone_id, week_hour, (sum(free) + 200 * any_value(share)) / (count(*) + 200) AS share
               FROM train JOIN zones USING (zone_id) GROUP BY zone_id, week_hour),
actual AS (SELECT zone_id, date_trunc('hour', timestamp) AS hour, any_value(week_hour) AS week_hour,
                  count(*) AS readings, avg(available::INT) AS available_share
           FROM r WHERE held_out AND zone_id IS NOT NULL GROUP BY ALL)
SELECT a.zone_id, a.hour, a.readings, a.available_share,
       CASE WHEN z.zone_id IS NULL THEN coalesce(fh.share, f.share) ELSE coalesce(zh.share, z.share) END AS predicted_share
FROM actual a CROSS JOIN fleet f LEFT JOIN zones z USING (zone_id) LEFT JOIN zone_hours zh USING (zone_id, week_hour)
LEFT JOIN fleet_hours fh ON fh.week_hour = a.week_hour
