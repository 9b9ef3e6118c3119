"""Data-quality checks, positions and identity fields of the readings."""

from pyspark.sql import DataFrame, Window, functions as F

from fleetscope.functions.text import PLAIN_DECIMAL, plate_key, trim_ascii
from fleetscope.functions.times import iso_text, micros_between
from fleetscope.operators.ordering import CHUNK_BITS, running_before

QUALITY_CHECKS = (
    "fuel_null", "fuel_out_of_range", "range_null", "position_missing", "position_unparsable",
    "position_zero", "location_blank", "plate_missing", "last_update_missing", "repeated_listing",
    "late_row",
)


def timestamp_text(readings: DataFrame) -> DataFrame:
    """Each reading's time as the ISO text the collector wrote."""
    return readings.select("id", iso_text("timestamp").alias("ts_text"))


def _decimal_text(text, comma_as_point: bool):
    t = trim_ascii(text)
    if comma_as_point:
        commas = F.length(t) - F.length(F.regexp_replace(t, ",", ""))
        t = F.when(commas == 1, F.regexp_replace(t, ",", ".")).otherwise(t)
    return t


def with_position(readings: DataFrame) -> DataFrame:
    """Add ``lat_deg`` and ``lng_deg`` from the text coordinates: blanks trimmed, a single
    comma read as the decimal point, plain decimals only; both NULL when
    either is unusable, both are zero, or one is out of range."""
    lat_t = _decimal_text(F.col("lat"), True)
    lng_t = _decimal_text(F.col("lng"), True)
    lat, lng = lat_t.try_cast("double"), lng_t.try_cast("double")
    ok = (lat_t.rlike(PLAIN_DECIMAL) & lng_t.rlike(PLAIN_DECIMAL)
          & ~((lat == 0) & (lng == 0)) & lat.between(-90, 90) & lng.between(-180, 180))
    ok = F.coalesce(ok, F.lit(False))
    return readings.select("*", F.when(ok, lat).alias("lat_deg"), F.when(ok, lng).alias("lng_deg"))


def parsed_positions(readings: DataFrame) -> DataFrame:
    """Each reading's position in degrees, NULL where unusable."""
    return with_position(readings).select("id", "car_id", "lat_deg", "lng_deg")


def late_arrivals(readings: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """Readings stored after a reading of a later time: in id order, some
    smaller id has a larger timestamp.  The running maximum is computed in
    chunks of ids, never in one task."""
    r = running_before(readings.select("id", "car_id", "timestamp"), "id", "timestamp", F.max,
                       "max_earlier_ts", chunk_bits)
    return (r.where(F.col("max_earlier_ts") > F.col("timestamp"))
            .select("id", "car_id", "timestamp", "max_earlier_ts",
                    (micros_between("timestamp", "max_earlier_ts") / F.lit(1e6)).alias("delay_seconds")))


def readings_quality_report(readings: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """Rows failing each of the eleven checks, with the table's row count."""
    lat_t, lng_t = trim_ascii(F.col("lat")), trim_ascii(F.col("lng"))
    both = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    plain = lat_t.rlike(PLAIN_DECIMAL) & lng_t.rlike(PLAIN_DECIMAL)
    checks = {
        "fuel_null": F.col("fuel").isNull(),
        "fuel_out_of_range": (F.col("fuel") < 0) | (F.col("fuel") > 100),
        "range_null": F.col("range").isNull(),
        "position_missing": F.col("lat").isNull() | F.col("lng").isNull(),
        "position_unparsable": both & ~plain,
        "position_zero": both & plain & (lat_t.cast("double") == 0) & (lng_t.cast("double") == 0),
        "location_blank": F.col("location").isNull() | (trim_ascii(F.col("location")) == ""),
        "plate_missing": F.col("reg_plate").isNull(),
        "last_update_missing": F.col("last_update").isNull(),
    }
    row = readings.agg(F.count(F.lit(1)).alias("total"),
                       *[F.count(F.when(cond, 1)).alias(name) for name, cond in checks.items()])
    stacked = ", ".join(f"'{name}', {name}" for name in checks)
    per_check = row.selectExpr("total", f"stack({len(checks)}, {stacked}) as (check_name, failing)")
    repeated = (readings.groupBy("car_id", "timestamp").agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0)).alias("failing"))
                .select(F.lit("repeated_listing").alias("check_name"), "failing"))
    late = (late_arrivals(readings, chunk_bits).agg(F.count(F.lit(1)).alias("failing"))
            .select(F.lit("late_row").alias("check_name"), "failing"))
    rows = (per_check.select("check_name", F.col("failing").cast("long"), F.col("total").cast("long"))
            .unionByName(repeated.select("check_name", F.col("failing").cast("long"),
                                         F.lit(None).cast("long").alias("total")))
            .unionByName(late.select("check_name", F.col("failing").cast("long"),
                                     F.lit(None).cast("long").alias("total"))))
    return rows.select("check_name", "failing", F.max("total").over(Window.partitionBy()).alias("total"))


def plate_history(readings: DataFrame) -> DataFrame:
    """Normalized plates each car has reported, with counts and time span."""
    keyed = readings.where(F.col("reg_plate").isNotNull()).withColumn("plate_key", plate_key("reg_plate"))
    return keyed.groupBy("car_id", "plate_key").agg(
        F.count(F.lit(1)).alias("readings"), F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))


def plates_shared_by_cars(readings: DataFrame) -> DataFrame:
    """Normalized plates reported for two or more cars.  Pre-aggregated per
    (plate, car) so the per-plate step sees one row per car."""
    per_car = (readings.where(F.col("reg_plate").isNotNull())
               .groupBy(plate_key("reg_plate").alias("plate_key"), "car_id")
               .agg(F.count(F.lit(1)).alias("n")))
    return (per_car.groupBy("plate_key").agg(F.count(F.lit(1)).alias("cars"), F.sum("n").alias("readings"))
            .where(F.col("cars") >= 2))
