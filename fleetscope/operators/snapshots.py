"""Validating landed polls and turning their car lists into readings.

A poll is one ``snapshot_id``; landed copies of it are identical and count
once.  Bodies are parsed where they are read and never shuffled or sorted:
copies are merged afterwards, as narrow rows per poll or per car.  A poll fails
whole, for the first failing rule in this order:
``http_error`` (status 400 or more), ``bad_json`` (body missing or not one
complete JSON value), ``no_cars`` (not an object, or ``cars`` missing, null or
not an array) and ``bad_car_id`` (an element that is not an object, or whose
``id`` is missing, null or not convertible to an integer).  An empty car list
is a valid poll with no readings.
"""

from pyspark.sql import DataFrame, functions as F

from fleetscope.functions import json_fields as J
from fleetscope.functions.text import python_float_text
from fleetscope.functions.times import micros_between
from fleetscope.operators.ordering import ROWS_PER_SLICE, running_before, with_previous
from fleetscope.schema import READING_COLUMNS

# payload key -> readings column, with the conversion applied
TEXT_FIELDS = {"lat": "lat", "lng": "lng", "location": "location", "regPlate": "reg_plate",
               "lastUpdate": "last_update"}
INTEGER_FIELDS = {"zoneId": "zone_id", "modelId": "model_id", "sideNumber": "side_number", "range": "range"}
POLL_COLUMNS = ("snapshot_id", "zone", "polled_at", "status", "request_id")


def stamp_snapshots(snapshots: DataFrame, at=None) -> DataFrame:
    """Give every row of a poll one clock reading: ``at`` when given, else the
    query's local wall-clock time.  A whole poll shares the value because the
    stamp is set before its car list is exploded."""
    stamp = F.lit(at).cast("timestamp_ntz") if at is not None else F.localtimestamp()
    return snapshots.withColumn("polled_at", stamp)


def staged_cars(snapshots: DataFrame, keep=()) -> DataFrame:
    """Landed rows parsed once and exploded: one row per car element with the
    poll's columns and those in ``keep``, ``pre_reason`` (the status, JSON and
    car-list rules) and the projected reading columns.  A row without elements
    (rejected or with an empty list) keeps one row with NULL ``pos``.  Landed
    copies of a poll give equal rows."""
    columns = [*POLL_COLUMNS, *keep]
    parsed = snapshots.select(*columns, J.parse_complete(F.col("body")).alias("_doc"))
    parsed = parsed.select(*columns, F.try_variant_get("_doc", "$.cars", "array<variant>").alias("cars"),
                           F.col("_doc").isNull().alias("_bad_json"))
    pre = (F.when(F.col("status") >= 400, "http_error").when(F.col("_bad_json"), "bad_json")
           .when(F.col("cars").isNull(), "no_cars"))
    rows = parsed.select(*columns, pre.alias("pre_reason"),
                         F.posexplode_outer(F.when(pre.isNull(), F.col("cars"))).alias("pos", "car"))
    return project_cars(rows)


def polls_from_staged(staged: DataFrame, keep=(), first=()) -> DataFrame:
    """Per poll: ``reason`` (NULL when accepted) and ``n_cars``, from staged
    rows, with the columns in ``keep`` and the smallest values of those in
    ``first``, which may differ between copies; a poll fails ``bad_car_id`` when an element has no usable id.  Cars
    are counted by their largest position, which copies leave unchanged."""
    columns = [*POLL_COLUMNS, *keep]
    per_poll = staged.groupBy(*columns, "pre_reason").agg(
        F.coalesce(F.max("pos") + 1, F.lit(0)).alias("_n"),
        F.max((F.col("pos").isNotNull() & F.col("car_id").isNull()).cast("int")).alias("_bad"),
        *[F.min(c).alias(c) for c in first])
    reason = F.coalesce(F.col("pre_reason"), F.when(F.col("_bad") == 1, F.lit("bad_car_id")))
    return per_poll.select(*columns, reason.alias("reason"),
                           F.when(reason.isNull(), F.col("_n")).cast("long").alias("n_cars"), *first)


def accepted_cars(staged: DataFrame, polls: DataFrame) -> DataFrame:
    """The cars of accepted polls, once each however often a poll landed."""
    accepted = polls.where(F.col("reason").isNull()).select("snapshot_id")
    return (staged.where(F.col("pos").isNotNull()).join(accepted, "snapshot_id", "left_semi")
            .select("snapshot_id", "pos", "zone", F.col("polled_at").alias("timestamp"),
                    *[c for c in READING_COLUMNS if c not in ("id", "timestamp")]).distinct())


def number_readings(cars: DataFrame, polls: DataFrame, after: int = 0) -> DataFrame:
    """Readings of accepted cars with ids ``after + 1``, ``after + 2``, ... by
    snapshot_id, then position in the car list.  ``polls`` holds every poll
    once with its ``reason`` and ``n_cars``."""
    accepted = polls.where(F.col("reason").isNull()).select("snapshot_id", "n_cars")
    earlier = running_before(accepted, "snapshot_id", "n_cars", F.sum, "_earlier").select("snapshot_id", "_earlier")
    number = F.lit(after).cast("long") + F.coalesce("_earlier", F.lit(0)) + F.col("pos") + 1
    return cars.join(earlier, "snapshot_id").withColumn("id", number.cast("long")).select(*READING_COLUMNS)


def poll_summary(snapshots: DataFrame, keep=()) -> DataFrame:
    """Per distinct poll: its columns and those in ``keep``, ``reason`` and
    ``n_cars``."""
    return polls_from_staged(staged_cars(snapshots, keep), keep)


def snapshot_rejects(checked: DataFrame) -> DataFrame:
    """Failing polls with the reason they failed."""
    return checked.where(F.col("reason").isNotNull()).select("snapshot_id", "zone", "polled_at", "status", "reason")


def snapshot_receipts(checked: DataFrame) -> DataFrame:
    """Cars retrieved, and so stored, per accepted poll (0 for an empty list)."""
    return checked.where(F.col("reason").isNull()).select("snapshot_id", "zone", "polled_at", "n_cars")


def explode_cars(snapshots: DataFrame) -> DataFrame:
    """One row per element of the car list of each usable poll (status below
    400, body an object with a ``cars`` array), with its 0-based position
    and its JSON text; elements need not be valid cars."""
    cars = F.try_variant_get(J.parse_complete(F.col("body")), "$.cars", "array<variant>")
    return (snapshots.where(F.col("status") < 400).select("snapshot_id", F.posexplode(cars).alias("pos", "car"))
            .select("snapshot_id", F.col("pos").cast("int").alias("pos"), F.to_json("car").alias("car_json")).distinct())


def project_cars(cars: DataFrame) -> DataFrame:
    """Map exploded car elements (``car`` VARIANT column) to reading columns.
    Field values and their JSON kinds are computed in a first projection so
    each is evaluated once; fractions are written as text in a last one, when
    the VARIANT values are gone."""
    keys = ["id", "fuel", "available", *TEXT_FIELDS, *INTEGER_FIELDS]
    staged = cars.select("*", *[J.field(F.col("car"), k).alias(f"_v_{k}") for k in keys])
    staged = staged.select("*", *[J.kind(F.col(f"_v_{k}")).alias(f"_k_{k}") for k in keys])

    def v(k):
        return F.col(f"_v_{k}"), F.col(f"_k_{k}")

    out = {"car_id": J.as_integer(*v("id"))}
    out |= {col: J.as_text(*v(k)) for k, col in TEXT_FIELDS.items()}
    out |= {col: J.as_integer(*v(k)) for k, col in INTEGER_FIELDS.items()}
    out |= {"fuel": J.as_double(*v("fuel")), "available": J.truthy(*v("available"))}
    fractions = [J.as_fraction(*v(k)).alias(f"_f_{col}") for k, col in TEXT_FIELDS.items()]
    rest = [c for c in cars.columns if c != "car"]
    read = staged.select(*rest, *[value.alias(col) for col, value in out.items()], *fractions)
    texts = {col: F.coalesce(col, python_float_text(f"_f_{col}")).alias(col) for col in TEXT_FIELDS.values()}
    return read.select(*rest, *[texts.get(col, F.col(col)) for col in out])


def zone_reported_mismatch(staged: DataFrame) -> DataFrame:
    """Cars of accepted polls whose reported zone differs from the polled zone."""
    differ = staged.where(F.col("zone_id").isNotNull() & (F.col("zone_id") != F.col("zone")))
    return (accepted_cars(differ, polls_from_staged(staged))
            .select("snapshot_id", F.col("pos").cast("int").alias("pos"), "car_id", "zone", "zone_id"))


def repeated_snapshot_bodies(snapshots: DataFrame) -> DataFrame:
    """Accepted polls with cars whose body repeats the body of a smaller
    snapshot_id.  Bodies are compared by their SHA-256 digests."""
    summary = poll_summary(snapshots.withColumn("_digest", F.unhex(F.sha2("body", 256))), keep=("_digest",))
    polls = summary.where(F.col("n_cars") > 0).select("snapshot_id", "zone", "polled_at", "_digest")
    firsts = (polls.groupBy("_digest").agg(F.min("snapshot_id").alias("first_snapshot_id"), F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1))
    return (polls.join(firsts, "_digest").where(F.col("snapshot_id") > F.col("first_snapshot_id"))
            .select("snapshot_id", "first_snapshot_id", "zone", "polled_at"))


def snapshot_poll_gaps(checked: DataFrame, max_gap_minutes: float = 20.0,
                       rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Consecutive accepted polls of a zone more than ``max_gap_minutes``
    apart.  A zone may hold most polls, so the ordering is sliced in time
    like any per-key ordering."""
    polls = checked.where(F.col("reason").isNull()).select("zone", "snapshot_id", "polled_at")
    prev = with_previous(polls, "zone", "polled_at", "snapshot_id", [], rows_per_slice) \
        .where(F.col("prev_snapshot_id").isNotNull())
    gap = micros_between("prev_polled_at", "polled_at") / F.lit(6e7)
    return (prev.withColumn("gap_minutes", gap).where(F.col("gap_minutes") > F.lit(max_gap_minutes))
            .select("zone", "prev_snapshot_id", "snapshot_id", "prev_polled_at", "polled_at", "gap_minutes"))


def poll_coverage(requests: DataFrame, checked: DataFrame) -> DataFrame:
    """For each scheduled request: landed snapshots, accepted ones, landed
    flag.  Snapshots are counted per request before the join."""
    per_request = (checked.where(F.col("request_id").isNotNull()).groupBy("request_id")
                   .agg(F.count(F.lit(1)).alias("n_snapshots"),
                        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_accepted")))
    joined = requests.join(per_request, "request_id", "left")
    return joined.select("request_id", "zone", "scheduled_at", "kind",
                         F.coalesce("n_snapshots", F.lit(0)).cast("long").alias("n_snapshots"),
                         F.coalesce("n_accepted", F.lit(0)).cast("long").alias("n_accepted"),
                         (F.coalesce("n_snapshots", F.lit(0)) > 0).alias("landed"))
