"""Fleet statistics, histories and availability profiles of the readings table."""

from pyspark.sql import DataFrame, Window, functions as F

from fleetscope import schema
from fleetscope.functions.text import status_label
from fleetscope.functions.times import day_of, hour_of, micros_between
from fleetscope.operators.ordering import ROWS_PER_SLICE, order_key, with_sequence

def fleet_stats(readings: DataFrame) -> DataFrame:
    """One row: readings, first and last time, exact number of cars.  The
    distinct count is planned as a partial aggregate per car, so a hot car
    collapses to one row per task before the shuffle."""
    return readings.agg(F.count(F.lit(1)).alias("total_readings"), F.min("timestamp").alias("first_ts"),
                        F.max("timestamp").alias("last_ts"), F.count_distinct("car_id").alias("unique_cars"))


def latest_readings(readings: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest readings of the whole fleet (time, then id, both
    descending) with an availability label; a top-k, not a full sort."""
    order = [F.desc("timestamp"), F.desc("id")]
    top = readings.select("id", "timestamp", "car_id", "location", "fuel", "available").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "id", "timestamp", "car_id", "location", "fuel", "available",
                      status_label("available").alias("status"))


def filter_car(readings: DataFrame, car_id: int) -> DataFrame:
    """Readings of one car; an unknown car gives no rows.  The equality
    reaches the Parquet scan as a pushed filter."""
    return readings.where(F.col("car_id") == F.lit(car_id))


def readings_for_cars(readings: DataFrame, cars: DataFrame) -> DataFrame:
    """Readings of a set of cars: one semi-join instead of a query per car."""
    return readings.join(cars.select("car_id").distinct(), "car_id", "left_semi")


def car_history(readings: DataFrame, car_id: int, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """One car's readings numbered from 1, oldest first.  The car filter
    reaches the Parquet scan."""
    one = filter_car(readings, car_id).select("car_id", "id", "timestamp", "fuel", "available")
    return (with_sequence(one, "car_id", "timestamp", "id", rows_per_slice=rows_per_slice)
            .select("seq", "id", "timestamp", "fuel", "available"))


def watchlist_readings(readings: DataFrame, watchlist: DataFrame,
                       rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Full histories of the watched cars, numbered per car in time order."""
    watched = readings_for_cars(readings, watchlist)
    return (with_sequence(watched, "car_id", "timestamp", "id", rows_per_slice=rows_per_slice)
            .select("seq", *schema.READING_COLUMNS))


def car_activity_span(readings: DataFrame) -> DataFrame:
    """Per car: readings, first and last time, available readings and
    readings without fuel."""
    return readings.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.when(F.col("available"), 1)).alias("available_readings"),
        F.count(F.when(F.col("fuel").isNull(), 1)).alias("null_fuel_readings"))


def daily_reading_counts(readings: DataFrame) -> DataFrame:
    """Per calendar day: readings, cars seen and polls (distinct times)."""
    return readings.groupBy(day_of("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("car_id").alias("cars"),
        F.count_distinct("timestamp").alias("polls"))


def fleet_availability_by_poll(readings: DataFrame) -> DataFrame:
    """Per poll time: readings, cars, available readings and their share."""
    return (readings.groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("car_id").alias("cars"),
        F.count(F.when(F.col("available"), 1)).alias("available_readings"))
        .withColumn("available_share", F.col("available_readings") / F.col("readings")))


def hourly_availability_by_zone(readings: DataFrame) -> DataFrame:
    """Share of available readings per reported zone and wall-clock hour."""
    return (readings.groupBy("zone_id", hour_of("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("available"), 1)).alias("available_readings"))
        .withColumn("available_share", F.col("available_readings") / F.col("readings")))


def zone_hourly_fleet_size(readings: DataFrame) -> DataFrame:
    """Distinct cars seen per reported zone and wall-clock hour, and the
    polls that saw them: the supply side next to availability shares."""
    return readings.groupBy("zone_id", hour_of("timestamp").alias("hour")).agg(
        F.count_distinct("car_id").alias("cars"), F.count_distinct("timestamp").alias("polls"),
        F.count_distinct(F.when(F.col("available"), F.col("car_id"))).alias("available_cars"))


def car_daily_utilization(readings: DataFrame) -> DataFrame:
    """Per car and day, the share of readings in which it was unavailable."""
    return (readings.groupBy("car_id", day_of("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(~F.col("available"), 1)).alias("unavailable_readings"))
        .withColumn("unavailable_share", F.col("unavailable_readings") / F.col("readings")))


def last_ids(readings: DataFrame) -> DataFrame:
    """Per car, the id and time of its last reading by (timestamp, id).  A
    hash aggregate over a one-number order key: it combines partially before
    the shuffle, so a hot car costs one row per task."""
    return readings.groupBy("car_id").agg(F.max_by("id", order_key()).alias("last_id"),
                                          F.max("timestamp").alias("last_ts"))


def latest_per_car(readings: DataFrame) -> DataFrame:
    """Each car's last reading by (timestamp, id), all columns copied: the
    last id per car, then the row with that id (one per car)."""
    last = last_ids(readings).select(F.col("last_id").alias("id"))
    chosen = readings.join(last, "id", "left_semi")
    # a merge may see the same reading twice (state and new rows); keep one
    return chosen.dropDuplicates(["car_id"]).select(
        "car_id", *[c for c in schema.READING_COLUMNS if c != "car_id"])


def stale_cars(readings: DataFrame, gap_hours: float = 24.0) -> DataFrame:
    """Cars whose last reading is more than ``gap_hours`` before the newest
    reading of the table, which a scalar subquery finds."""
    newest = readings.agg(F.max("timestamp")).scalar()
    hours = micros_between(F.col("last_ts"), F.col("_newest")) / F.lit(3.6e9)
    return (last_ids(readings).select("car_id", "last_ts", "last_id", newest.alias("_newest"))
            .withColumn("hours_silent", hours)
            .where(F.col("hours_silent") > F.lit(gap_hours))
            .select("car_id", "last_ts", "last_id", "hours_silent"))


def repeated_listings(readings: DataFrame) -> DataFrame:
    """Cars listed more than once in one poll; ``differing`` tells whether
    two copies disagree in any column but id (NULLs equal, text exact).
    Groups are found by a hash aggregate; only the rows of repeated groups
    are then compared field by field."""
    groups = (readings.groupBy("car_id", "timestamp").agg(
        F.count(F.lit(1)).alias("readings"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
        .where(F.col("readings") >= 2))
    content = F.struct(*[c for c in schema.READING_COLUMNS if c not in ("id", "car_id", "timestamp")])
    copies = readings.join(groups.select("car_id", "timestamp"), ["car_id", "timestamp"], "left_semi")
    spread = (copies.groupBy("car_id", "timestamp")
              .agg(F.min(content).alias("_lo"), F.max(content).alias("_hi"))
              .select("car_id", "timestamp", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("differing")))
    return groups.join(spread, ["car_id", "timestamp"])


def watchlist_latest_state(readings: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every watched car with how often and when it was last listed, and its
    last reading; reading columns are NULL for cars that never reported."""
    listed = watchlist.groupBy("car_id").agg(F.count(F.lit(1)).alias("times_listed"),
                                             F.max("added_at").alias("last_added_at"))
    watched = readings.join(listed.select("car_id"), "car_id", "left_semi")
    latest = latest_per_car(watched.select("car_id", *[c for c in schema.READING_COLUMNS if c != "car_id"]))
    return listed.join(latest, "car_id", "left").select(
        "car_id", "times_listed", "last_added_at", F.col("id").alias("last_id"),
        F.col("timestamp").alias("last_ts"), "fuel", "available", "location")


def approx_unique_cars_daily(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct cars per day estimated by HyperLogLog++ (relative standard
    deviation ``rsd``); the sketch merges partially, so no car set is built."""
    return readings.groupBy(day_of("timestamp").alias("day")).agg(
        F.approx_count_distinct("car_id", rsd).cast("double").alias("est_cars"))


def approx_fuel_quantiles_by_zone(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile fuel per reported zone from a
    mergeable quantile sketch; rank error is about n / ``accuracy``."""
    q = F.percentile_approx("fuel", [0.1, 0.5, 0.9], accuracy)
    return (readings.where(F.col("fuel").isNotNull()).groupBy("zone_id")
            .agg(F.count("fuel").alias("n"), q.alias("_q"))
            .select("zone_id", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def range_fuel_fit_by_model(readings: DataFrame) -> DataFrame:
    """Least-squares line ``range = intercept + slope * fuel`` per model over
    readings with fuel in [0, 100]; NULL slope and intercept without spread
    in fuel, NULL r2 also without spread in range."""
    usable = readings.where(F.col("model_id").isNotNull() & F.col("fuel").isNotNull()
                            & F.col("range").isNotNull() & F.col("fuel").between(0, 100))
    y, x = F.col("range").cast("double"), F.col("fuel")
    fit = usable.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"), F.regr_r2(y, x).alias("_r2"),
        F.var_pop(y).alias("_vy"))
    return fit.select("model_id", "n", "slope", "intercept",
                      F.when(F.col("slope").isNotNull() & (F.col("_vy") > 0), F.col("_r2")).alias("r2"))
