"""The stored availability model, daily car summaries and past states."""

import datetime

import pytest
from pyspark.sql import functions as F

from fleetscope import schema
from fleetscope.operators.watched import state_when_watched
from fleetscope.plans.forecast import fit_availability, forecast_availability, zone_availability_forecast
from fleetscope.plans.unique_cars import DailyCarSummaries, unique_cars_any_period

T0 = datetime.datetime(2025, 10, 1, 8, 0, 0)


@pytest.fixture(scope="module")
def readings(spark, data_dir):
    return spark.read.schema(schema.READINGS).parquet(f"{data_dir}/sf0.01/car_readings.parquet")


def test_held_back_week_changes_no_forecast(readings, tmp_path):
    last = readings.agg(F.max("timestamp")).first()[0].date()
    future = F.col("timestamp").cast("date") > F.lit(last - datetime.timedelta(days=7))
    turned = readings.withColumn("available", F.when(future, ~F.col("available")).otherwise(F.col("available")))
    forecasts = [{(r.zone_id, r.hour): r for r in zone_availability_forecast(df, str(tmp_path / name)).collect()}
                 for name, df in (("a", readings), ("b", turned))]
    groups = readings.where(future & F.col("zone_id").isNotNull()).select("zone_id", F.date_trunc("hour", "timestamp")).distinct()
    assert len(forecasts[0]) == groups.count() > 0 and forecasts[0].keys() == forecasts[1].keys()
    for key, row in forecasts[0].items():
        assert row.predicted_share == forecasts[1][key].predicted_share and 0 <= row.predicted_share <= 1
        assert row.available_share == pytest.approx(1 - forecasts[1][key].available_share)

    constant = readings.where(~future).agg(F.avg(F.col("available").cast("int"))).first()[0]
    rows = list(forecasts[0].values())

    def error(predicted):
        return (sum(r.readings * (predicted(r) - r.available_share) ** 2 for r in rows) / sum(r.readings for r in rows)) ** 0.5

    assert error(lambda r: r.predicted_share) < error(lambda r: constant) + 0.01


def test_model_learns_daily_rhythm_and_knows_new_zones(spark):
    # made-up zone whose cars are free at night only, over four weeks of a thousand readings an hour
    hours = spark.range(24 * 28).select((F.lit(T0) + F.make_dt_interval(hours=F.col("id").cast("int"))).cast("timestamp_ntz").alias("timestamp"))
    rows = hours.crossJoin(spark.range(1000)).select("timestamp", F.lit(1).cast("long").alias("zone_id"),
                                                    (F.hour("timestamp") < 6).alias("available"))
    asked = spark.createDataFrame([(zone, T0 + datetime.timedelta(days=40, hours=h)) for zone in (1, 2) for h in (4, 20)],
                                  "zone_id long, hour timestamp_ntz")
    found = {(r.zone_id, r.hour.hour): r.predicted_share
             for r in forecast_availability(fit_availability(rows), asked).collect()}
    assert all(found[zone, 12] < 0.1 and found[zone, 4] > 0.9 for zone in (1, 2))


def test_daily_summaries_in_batches(spark, readings, tmp_path):
    table = DailyCarSummaries(spark, str(tmp_path / "summaries"))
    even = F.col("id") % 2 == 0
    for part in (readings.where(even), readings.where(~even), readings.where(even)):
        summaries = table.add(part)
    found = {(r.first_day, r.last_day): r.est_cars for r in unique_cars_any_period(summaries).collect()}
    cars = {}
    for r in readings.select(F.to_date("timestamp").alias("day"), "car_id").distinct().collect():
        cars.setdefault(r.day, set()).add(r.car_id)
    days = sorted(cars)
    assert len(found) == len(days) * (len(days) + 1) // 2
    for i, first in enumerate(days):
        seen = set()
        for last in days[i:]:
            seen |= cars[last]
            assert found[first, last] == pytest.approx(len(seen), rel=0.05)


def test_many_cars_stay_within_five_percent(spark, tmp_path):
    rows = spark.range(300_000).select((F.col("id") % 200_000).alias("car_id"), F.expr(
        "timestamp_ntz'2025-10-01' + make_dt_interval(cast(id div 100000 as int))").alias("timestamp"))
    found = unique_cars_any_period(DailyCarSummaries(spark, str(tmp_path / "many")).add(rows)).collect()
    exact = {0: 100_000, 1: 200_000, 2: 200_000}
    assert len(found) == 6
    for r in found:
        assert r.est_cars == pytest.approx(exact[(r.last_day - r.first_day).days], rel=0.05)


def test_state_at_each_listing(spark):
    def at(minutes):
        return T0 + datetime.timedelta(minutes=minutes)

    rows = [(1, at(0), 7, 50.0), (2, at(10), 7, None), (3, at(10), 7, 40.0), (4, at(30), 7, 30.0), (5, at(5), 8, 20.0)]
    readings = spark.createDataFrame([tuple({"id": i, "timestamp": ts, "car_id": car, "fuel": fuel, "available": True}.get(f)
                                            for f in schema.READINGS.fieldNames()) for i, ts, car, fuel in rows], schema.READINGS)
    listed = [(7, at(-1)), (7, at(0)), (7, at(10)), (7, at(10)), (7, at(20)), (7, at(99)), (8, at(4)), (9, at(50))]
    watchlist = spark.createDataFrame([(car, ts, None) for car, ts in listed], schema.WATCHLIST)
    found = sorted((r.car_id, r.added_at, r.reading_id, r.age_minutes) for r in state_when_watched(readings, watchlist).collect()
                   if r.reading_id)
    assert found == [(7, at(0), 1, 0.0), (7, at(10), 3, 0.0), (7, at(10), 3, 0.0), (7, at(20), 3, 10.0), (7, at(99), 4, 69.0)]
    assert state_when_watched(readings, watchlist).count() == len(listed)
