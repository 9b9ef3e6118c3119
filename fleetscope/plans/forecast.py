"""Forecasting the share of available cars per zone and hour of the week.

The model is a small table of expected shares: one row for each zone and hour
of the week, and rows without a zone for the fleet, which stand in for zones
that the model has not seen.  Shares from few readings are drawn towards the
zone's share over the whole week, and that towards the fleet's.  The table is
stored like any other and forecasts any later hour by a join.
"""

from pyspark.sql import Column, DataFrame, functions as F

from fleetscope.functions.times import day_of
from fleetscope.operators.fleet import hourly_availability_by_zone

#: Readings that the wider share counts for against a zone's or an hour's own.
PRIOR_READINGS = 200


def hour_of_week(ts) -> Column:
    """0 for Sunday's first hour to 167 for Saturday's last, by wall clock."""
    return (F.dayofweek(ts) - 1) * 24 + F.hour(ts)


def fit_availability(readings: DataFrame, prior_readings: float = PRIOR_READINGS) -> DataFrame:
    """The model table ``zone_id``, ``week_hour``, ``share``.  Readings are
    counted once per zone and hour; all shares follow from those few counts.
    Without readings the table is empty."""
    def drawn(free, n, wider):
        return (F.coalesce(free, F.lit(0)) + F.lit(float(prior_readings)) * wider) / (F.coalesce(n, F.lit(0)) + prior_readings)

    totals = [F.sum("n").alias("_n"), F.sum("free").alias("_free")]
    counts = (readings.groupBy("zone_id", hour_of_week("timestamp").alias("week_hour"))
              .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("available"), 1)).alias("free")))
    fleet = counts.agg(*totals).where(F.col("_n") > 0).select((F.col("_free") / F.col("_n")).alias("_fleet"))
    zones = counts.where(F.col("zone_id").isNotNull()).groupBy("zone_id").agg(*totals).join(fleet)
    wider = zones.select("zone_id", drawn(F.col("_free"), F.col("_n"), F.col("_fleet")).alias("_wider")).unionByName(
        fleet.select(F.lit(None).cast("long").alias("zone_id"), F.col("_fleet").alias("_wider")))
    hours = wider.withColumn("week_hour", F.explode(F.sequence(F.lit(0), F.lit(167))))
    per_hour = counts.where(F.col("zone_id").isNotNull()).unionByName(
        counts.groupBy("week_hour").agg(F.sum("n").alias("n"), F.sum("free").alias("free"))
        .withColumn("zone_id", F.lit(None).cast("long")))
    same = hours.zone_id.eqNullSafe(per_hour.zone_id) & (hours.week_hour == per_hour.week_hour)
    return hours.join(per_hour, same, "left").select(
        hours.zone_id, hours.week_hour, drawn(F.col("free"), F.col("n"), F.col("_wider")).alias("share"))


def forecast_availability(model: DataFrame, hours: DataFrame) -> DataFrame:
    """Add ``predicted_share`` to rows of ``zone_id`` and ``hour``."""
    fleet = model.where(F.col("zone_id").isNull()).select("week_hour", F.col("share").alias("_fleet"))
    zones = model.where(F.col("zone_id").isNotNull())
    return (hours.withColumn("week_hour", hour_of_week("hour")).join(fleet, "week_hour")
            .join(zones, ["zone_id", "week_hour"], "left")
            .select(*hours.columns, F.coalesce("share", "_fleet").alias("predicted_share")))


def zone_availability_forecast(readings: DataFrame, model_path: str, held_out_days: int = 7) -> DataFrame:
    """Train on all but the last days, store the model in the new folder
    ``model_path`` and set its forecasts for those days against what came."""
    newest = readings.agg(F.max(day_of("timestamp"))).first()[0]
    if newest is None:
        held_out = F.lit(False)
    else:
        held_out = day_of("timestamp") > F.date_sub(F.lit(newest), held_out_days)
    fit_availability(readings.where(~held_out)).write.parquet(model_path)
    model = readings.sparkSession.read.parquet(model_path)
    actual = hourly_availability_by_zone(readings.where(held_out & F.col("zone_id").isNotNull()))
    return forecast_availability(model, actual.select("zone_id", "hour", "readings", "available_share"))
