"""Rentals, movements and regular time series drawn from the readings."""

from pyspark.sql import Column, DataFrame, functions as F

from fleetscope.functions.times import hour_of, micros_between
from fleetscope.operators.ordering import ROWS_PER_SLICE, order_key, slice_cuts, with_previous, with_sequence
from fleetscope.operators.pairs import pairs_with
from fleetscope.operators.quality import with_position

EARTH_RADIUS_KM = 6371.0


def distance_km(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Great-circle distance between two positions in degrees."""
    north = F.sin(F.radians(F.col(lat2) - F.col(lat1)) / 2)
    east = F.sin(F.radians(F.col(lng2) - F.col(lng1)) / 2)
    part = north * north + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * east * east
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(part > 1, 1.0).otherwise(part)))


def car_trip_segments(readings: DataFrame, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Rentals: each run of unavailable readings between two available ones.
    They are found as neighbours among a car's available readings whose
    positions in its whole history lie further than one apart."""
    rows = with_position(readings).select("car_id", "id", "timestamp", "fuel", "available", "lat_deg", "lng_deg")
    free = with_sequence(rows, "car_id", "timestamp", "id", rows_per_slice=rows_per_slice).where("available")
    cuts = slice_cuts(readings.where("available"), "car_id", "timestamp", "id", rows_per_slice)
    pairs = with_previous(free, "car_id", "timestamp", "id", ["seq", "fuel", "lat_deg", "lng_deg"], rows_per_slice, cuts)
    between = F.col("seq") - F.col("prev_seq") - 1
    return pairs.where(between > 0).select(
        "car_id", F.col("prev_id").alias("start_id"), F.col("id").alias("end_id"),
        F.col("prev_timestamp").alias("start_ts"), F.col("timestamp").alias("end_ts"),
        (micros_between("prev_timestamp", "timestamp") / F.lit(6e7)).alias("minutes"),
        between.alias("unavailable_readings"), (F.col("prev_fuel") - F.col("fuel")).alias("fuel_used"),
        F.col("prev_lat_deg").alias("start_lat"), F.col("prev_lng_deg").alias("start_lng"),
        F.col("lat_deg").alias("end_lat"), F.col("lng_deg").alias("end_lng"),
        distance_km("prev_lat_deg", "prev_lng_deg", "lat_deg", "lng_deg").alias("distance_km"))


def trip_flows_by_area(trips: DataFrame) -> DataFrame:
    """Trips between map cells of a hundredth of a degree; unknown positions
    form a cell of their own."""
    cells = [F.floor(F.lit(100.0) * F.col(c)).cast("long").alias(name) for c, name in (
        ("start_lat", "from_lat_cell"), ("start_lng", "from_lng_cell"), ("end_lat", "to_lat_cell"), ("end_lng", "to_lng_cell"))]
    return trips.groupBy(*cells).agg(F.count(F.lit(1)).alias("trips"), F.count_distinct("car_id").alias("cars"),
                                     F.avg("minutes").alias("mean_minutes"))


def car_position_jumps(readings: DataFrame, max_speed: float = 150.0, min_distance: float = 1.0,
                       rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Consecutive readings of a car more than ``min_distance`` km apart that
    it could only cover faster than ``max_speed`` km/h."""
    pairs = pairs_with(with_position(readings), ("lat_deg", "lng_deg"), rows_per_slice)
    found = pairs.select(
        "car_id", F.col("id").alias("reading_id"), "prev_id", F.col("prev_timestamp").alias("prev_ts"),
        F.col("timestamp").alias("curr_ts"), F.col("prev_lat_deg").alias("prev_lat"), F.col("prev_lng_deg").alias("prev_lng"),
        F.col("lat_deg").alias("curr_lat"), F.col("lng_deg").alias("curr_lng"),
        distance_km("prev_lat_deg", "prev_lng_deg", "lat_deg", "lng_deg").alias("distance_km"),
        (micros_between("prev_timestamp", "timestamp") / F.lit(1e6)).alias("elapsed_seconds"))
    return found.where((F.col("distance_km") > min_distance)
                       & (F.col("distance_km") > F.col("elapsed_seconds") * F.lit(max_speed / 3600)))


def car_hourly_states(readings: DataFrame, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Each car's last known state at every full hour of its history.  A
    reading covers the full hours from its own time up to the next reading;
    a car's newest reading covers its own time if that is a full hour."""
    state = ["id", "timestamp", "zone_id", "fuel", "available"]
    pairs = pairs_with(readings, ("zone_id", "fuel", "available"), rows_per_slice)
    covered = pairs.select("car_id", *[F.col(f"prev_{c}").alias(c) for c in state],
                           (F.col("timestamp") - F.expr("INTERVAL '0.000001' SECOND")).alias("_until"))
    newest = (readings.groupBy("car_id").agg(F.max_by(F.struct(*state), order_key()).alias("_r"))
              .select("car_id", "_r.*").withColumn("_until", F.col("timestamp")))
    begun = hour_of("timestamp")
    first = F.when(begun == F.col("timestamp"), begun).otherwise(begun + F.expr("INTERVAL 1 HOUR"))
    hours = F.when(first <= F.col("_until"), F.sequence(first, F.col("_until"), F.expr("INTERVAL 1 HOUR")))
    return (covered.unionByName(newest).withColumn("hour", F.explode(hours))
            .select("car_id", "hour", F.col("id").alias("reading_id"), "zone_id", "fuel", "available",
                    (micros_between("timestamp", "hour") / F.lit(6e7)).alias("age_minutes")))


def poll_lateness(requests: DataFrame, snapshots: DataFrame, clock_zone: str = "Europe/Warsaw") -> DataFrame:
    """How long after its schedule (UTC) each poll ran, by a clock that shows
    the local time of ``clock_zone``.  Where clocks go back, a shown time
    stands for two moments: the first one not before the schedule counts, or
    else the later one.  A time that the clock never shows gives NULL."""
    def shown(utc: Column) -> Column:
        return F.convert_timezone(F.lit("UTC"), F.lit(clock_zone), utc)

    polls = snapshots.select("snapshot_id", "request_id", "polled_at").distinct()
    near = [F.col("polled_at") + F.expr(f"INTERVAL {days} DAY") for days in ("-1", "1")]
    moments = F.filter(F.array(*[F.col("polled_at") - (shown(at) - at) for at in near]),
                       lambda utc: shown(utc) == F.col("polled_at"))
    in_time = F.filter("_moments", lambda utc: utc >= F.col("scheduled_at"))
    return (polls.join(requests, "request_id").withColumn("_moments", moments)
            .withColumn("polled_at_utc", F.coalesce(F.array_min(in_time), F.array_max("_moments")))
            .select("snapshot_id", "request_id", "zone", "kind", "scheduled_at", "polled_at_utc",
                    (micros_between("scheduled_at", "polled_at_utc") / F.lit(1e6)).alias("delay_seconds")))
