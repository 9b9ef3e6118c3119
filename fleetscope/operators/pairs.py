"""Consecutive readings of a car and the changes between them.

A pair is a reading and the same car's previous reading in (timestamp, id)
order.  Repeated listings and unavailable readings are ordinary members, so
pairs are formed first and filtered afterwards.
"""

from pyspark.sql import Column, DataFrame, functions as F

from fleetscope.functions.text import location_key, nfc
from fleetscope.operators.ordering import ROWS_PER_SLICE, order_key, with_previous, with_sequence

PAIR_COLUMNS = ("car_id", "reading_id", "prev_id", "prev_ts", "curr_ts", "prev_fuel", "curr_fuel",
                "prev_available", "curr_available")
EVENT_COLUMNS = ("car_id", "reading_id", "consumption", "prev_ts", "curr_ts")


def pairs_with(readings: DataFrame, cols=("fuel", "available"), rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Readings that have a predecessor, each with ``prev_timestamp``,
    ``prev_id`` and ``prev_<c>`` for the requested columns."""
    keep = ["car_id", "timestamp", "id"] + [c for c in cols if c not in ("car_id", "timestamp", "id")]
    return (with_previous(readings.select(*keep), "car_id", "timestamp", "id", list(cols), rows_per_slice)
            .where(F.col("prev_id").isNotNull()))


def reading_pairs(readings: DataFrame, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Each reading with its car's previous reading; n readings give n-1 pairs."""
    p = pairs_with(readings, ("fuel", "available"), rows_per_slice)
    return p.select("car_id", F.col("id").alias("reading_id"), "prev_id",
                    F.col("prev_timestamp").alias("prev_ts"), F.col("timestamp").alias("curr_ts"),
                    "prev_fuel", F.col("fuel").alias("curr_fuel"),
                    "prev_available", F.col("available").alias("curr_available"))


def drop_amount(min_drop: float = 0.1) -> Column:
    """The fuel consumed over a pair, or NULL when the pair is no event: the
    earlier reading was available, both fuels are known, and the fall,
    computed in binary double, is strictly greater than ``min_drop``.  The
    later availability is not looked at."""
    drop = F.col("prev_fuel") - F.col("curr_fuel")
    is_event = (F.col("prev_available") & F.col("prev_fuel").isNotNull() & F.col("curr_fuel").isNotNull()
                & (drop > F.lit(min_drop)))
    return F.when(is_event, drop)


def fuel_drops(pairs: DataFrame, min_drop: float = 0.1) -> DataFrame:
    """Pairs that are consumption events, with ``consumption``."""
    return pairs.withColumn("consumption", drop_amount(min_drop)).where(F.col("consumption").isNotNull())


def consumption_events(readings: DataFrame, min_drop: float = 0.1,
                       rows_per_slice: int = ROWS_PER_SLICE, extra=()) -> DataFrame:
    """Every fuel consumption event of the fleet.  ``extra`` names columns of
    the later reading to keep next to the event."""
    p = pairs_with(readings, ("fuel", "available") + tuple(extra), rows_per_slice)
    p = p.select("car_id", F.col("id").alias("reading_id"), F.col("prev_timestamp").alias("prev_ts"),
                 F.col("timestamp").alias("curr_ts"), "prev_fuel", F.col("fuel").alias("curr_fuel"),
                 "prev_available", *extra)
    return fuel_drops(p, min_drop).select(*EVENT_COLUMNS, *extra)


def refuel_events(readings: DataFrame, min_rise: float = 5.0,
                  rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Rises in fuel of strictly more than ``min_rise`` points between
    consecutive readings, whatever the availability."""
    p = reading_pairs(readings, rows_per_slice)
    added = F.col("curr_fuel") - F.col("prev_fuel")
    return (p.where(F.col("prev_fuel").isNotNull() & F.col("curr_fuel").isNotNull() & (added > F.lit(min_rise)))
            .select("car_id", "reading_id", "prev_ts", "curr_ts", "prev_fuel", "curr_fuel", added.alias("added")))


def location_changes(readings: DataFrame, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Pairs whose normalized addresses are both known and differ; case,
    spacing and Unicode form never make a move.  Only pairs whose raw texts
    differ are normalized, which few do, as most readings find a car parked
    where it was."""
    moved = pairs_with(readings, ("location",), rows_per_slice).where(F.col("prev_location") != F.col("location"))
    keyed = (moved.withColumn("_from", location_key(nfc("prev_location")))
             .withColumn("_to", location_key(nfc("location"))))
    return (keyed.where(F.col("_from") != F.col("_to"))
            .select("car_id", F.col("id").alias("reading_id"), F.col("prev_timestamp").alias("prev_ts"),
                    F.col("timestamp").alias("curr_ts"), "prev_location", F.col("location").alias("curr_location")))


def unavailable_spells(readings: DataFrame, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Maximal runs of consecutive readings of a car with ``available``
    false.  Inside a run the difference between a reading's position among
    all the car's readings and among its unavailable readings is constant,
    which identifies the run without a sequential scan."""
    unavailable = ~F.col("available")
    seq = with_sequence(readings.select("car_id", "timestamp", "id", "available"),
                        "car_id", "timestamp", "id", out="seq", flag=unavailable, flag_out="seq_unavailable",
                        rows_per_slice=rows_per_slice)
    order = order_key()
    return (seq.where(unavailable)
            .groupBy("car_id", (F.col("seq") - F.col("seq_unavailable")).alias("_run"))
            .agg(F.min_by("id", order).alias("first_id"), F.max_by("id", order).alias("last_id"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
                 F.count(F.lit(1)).alias("readings"))
            .select("car_id", "first_id", "last_id", "first_ts", "last_ts", "readings"))
