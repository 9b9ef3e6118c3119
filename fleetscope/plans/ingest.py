"""From landed snapshots to stored readings.

The readings store is a folder of Parquet tables partitioned by ingest batch::

    <root>/cars/batch=<n>/     cars of the accepted polls of batch n, numbered
                               from 1 by snapshot_id and position in the list
    <root>/polls/batch=<n>/    every poll of batch n with its reason
                               (NULL when accepted) and cars stored
    <root>/numbering/v=<k>/    for each run of polls that no other batch
                               interrupts, the cars of other batches before it

Reading ids number all cars by snapshot_id and position: a car's number in its
batch plus the cars of other batches before it.  They depend only on which
polls have landed, never on how the polls were cut into files and batches.
Storing a batch of newer polls adds one row to the numbering; a late poll
renumbers by the poll log alone, and stored cars are never rewritten.  Reading
the store joins the cars with these few rows, without a shuffle.

Each batch parses its bodies once, into a staging folder of projected car rows
that is removed when the batch is stored.  A batch overwrites only its own
partitions, so rerunning it after a failure replaces its rows, and polls
stored by an earlier batch are skipped, so a file delivered twice adds nothing.
Their bodies are not parsed again.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from fleetscope import schema
from fleetscope.functions.json_fields import allow_repeated_keys
from fleetscope.operators.ordering import running_before
from fleetscope.operators.snapshots import accepted_cars, number_readings, polls_from_staged, staged_cars
from fleetscope.sources.storage import VersionedTable, exists, remove_own

# So many polls of a batch are recognised as stored before their bodies are
# parsed; any others are dropped afterwards.
SKIPPED_UNPARSED = 1 << 21

POLL_LOG = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("zone", T.LongType()),
    T.StructField("polled_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("n_cars", T.LongType()),
    # the landed copy whose cars are stored, and the cars of the batch's earlier polls
    T.StructField("landed_row", T.LongType()),
    T.StructField("cars_before", T.LongType()),
])

CARS = T.StructType([T.StructField("snapshot_id", T.LongType()), T.StructField("number", T.LongType()),
                     *[f for f in schema.READINGS.fields if f.name != "id"]])

NUMBERING = T.StructType([
    T.StructField("batch", T.LongType()),
    T.StructField("first_snapshot", T.LongType()),
    T.StructField("last_snapshot", T.LongType()),
    T.StructField("n_cars", T.LongType()),
    T.StructField("cars_of_others", T.LongType()),
])


def _with_batch(s: T.StructType) -> T.StructType:
    return T.StructType(list(s.fields) + [T.StructField("batch", T.LongType())])


def ingest_snapshots(snapshots: DataFrame, high_water: int = 0) -> DataFrame:
    """Readings of the accepted polls, numbered from ``high_water + 1`` by
    snapshot_id, then position in the car list.  Nothing is stored, so bodies
    are parsed for the polls and again for their cars."""
    allow_repeated_keys(snapshots.sparkSession)
    staged = staged_cars(snapshots)
    polls = polls_from_staged(staged)
    return number_readings(accepted_cars(staged, polls), polls, high_water)


class ReadingsStore:
    """The batch-partitioned readings table with its poll log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.cars_path = f"{root}/cars"
        self.polls_path = f"{root}/polls"
        self.numbering = VersionedTable(spark, f"{root}/numbering", NUMBERING)

    def ensure(self) -> "ReadingsStore":
        """Create the empty tables if absent; existing rows are left alone."""
        for path, s in ((self.cars_path, CARS), (self.polls_path, POLL_LOG)):
            if not exists(self.spark, path):
                empty = self.spark.createDataFrame([], _with_batch(s))
                empty.write.mode("append").partitionBy("batch").parquet(path)
        return self

    def _read(self, path: str, s: T.StructType) -> DataFrame:
        return self.spark.read.schema(_with_batch(s)).parquet(path)

    def readings(self, after: int = 0) -> DataFrame:
        """All stored readings, with ids from ``after + 1``."""
        runs = self.numbering.read().select("batch", "first_snapshot", "last_snapshot", "cars_of_others")
        cars = self._read(self.cars_path, CARS).join(runs, "batch")
        return (cars.where(F.col("snapshot_id").between(F.col("first_snapshot"), F.col("last_snapshot")))
                .withColumn("id", F.lit(after).cast("long") + F.col("cars_of_others") + F.col("number"))
                .select(*schema.READING_COLUMNS))

    def polls(self) -> DataFrame:
        return self._read(self.polls_path, POLL_LOG).drop("batch", "landed_row", "cars_before")

    def quarantine(self) -> DataFrame:
        """Rejected polls with their reason."""
        return self.polls().where(F.col("reason").isNotNull()).select(
            "snapshot_id", "zone", "polled_at", "status", "reason")

    def receipts(self) -> DataFrame:
        """Cars stored per accepted poll."""
        return self.polls().where(F.col("reason").isNull()).select("snapshot_id", "zone", "polled_at", "n_cars")

    def _known_polls(self, snapshots: DataFrame, batch_id: int) -> DataFrame:
        """Ids of the polls that earlier batches have stored.  Only log entries
        within the batch's range of snapshot_ids are read."""
        first, last = snapshots.agg(F.min("snapshot_id"), F.max("snapshot_id")).first()
        return self._read(self.polls_path, POLL_LOG).where(
            (F.col("batch") < batch_id) & F.col("snapshot_id").between(F.lit(first), F.lit(last))).select("snapshot_id")

    def _number(self, batch_id: int) -> None:
        """Bring the numbering up to date after ``batch_id`` was stored."""
        log = self._read(self.polls_path, POLL_LOG).where(F.col("n_cars") > 0)
        known = self.numbering.read()
        stored = known.agg(F.max("last_snapshot").alias("last"), F.sum("n_cars").alias("cars"),
                           F.max((F.col("batch") == batch_id).cast("int")).alias("again")).first()
        run = [F.min("snapshot_id").alias("first_snapshot"), F.max("snapshot_id").alias("last_snapshot"),
               F.sum("n_cars").alias("n_cars")]
        added = log.where(F.col("batch") == batch_id).groupBy("batch").agg(*run)
        first = added.first()
        if not stored.again and (first is None or stored.last is None or first.first_snapshot > stored.last):
            runs = known.unionByName(added.withColumn("cars_of_others", F.lit(stored.cars or 0).cast("long")))
        else:
            earlier = F.coalesce("_earlier", F.lit(0)) - F.col("cars_before")
            runs = (running_before(log, "snapshot_id", "n_cars", F.sum, "_earlier")
                    .groupBy("batch", earlier.cast("long").alias("cars_of_others")).agg(*run))
        self.numbering.commit(runs, max(self.numbering.versions(), default=-1) + 1)

    def ingest(self, snapshots: DataFrame, batch_id: int, strict: bool = False) -> None:
        """Ingest one batch of landed snapshots: log every new poll with its
        reason and store the cars of the accepted ones.  With ``strict``, a
        batch holding any failing poll raises before either is written."""
        allow_repeated_keys(self.spark)
        allow_repeated_keys(snapshots.sparkSession)
        self.ensure()
        staging = f"{self.root}/staging/{uuid.uuid4().hex}"
        known = self._known_polls(snapshots, batch_id)
        again = snapshots.select("snapshot_id").join(known, "snapshot_id", "left_semi").distinct().limit(SKIPPED_UNPARSED)
        landed = (snapshots.join(F.broadcast(again), "snapshot_id", "left_anti")
                  .withColumn("landed_row", F.monotonically_increasing_id()))
        staged_cars(landed, keep=("landed_row",)).write.parquet(staging)
        staged = self.spark.read.parquet(staging)
        polls = polls_from_staged(staged, first=("landed_row",)).join(known, "snapshot_id", "left_anti")
        if strict:
            bad = polls.where(F.col("reason").isNotNull()).select("snapshot_id", "reason").limit(5).collect()
            if bad:
                remove_own(self.spark, staging)
                raise ValueError(f"batch {batch_id} holds failing polls: "
                                 + ", ".join(f"{r.snapshot_id} ({r.reason})" for r in bad))
        # the folders of the batch itself, so that a rerun without rows clears them too
        log = f"{self.polls_path}/batch={int(batch_id)}"
        numbered = running_before(polls, "snapshot_id", "n_cars", F.sum, "cars_before").fillna(0, "cars_before")
        numbered.select(*POLL_LOG.fieldNames()).write.mode("overwrite").parquet(log)
        chosen = (self.spark.read.schema(POLL_LOG).parquet(log).where(F.col("reason").isNull())
                  .select("snapshot_id", "landed_row", "cars_before"))
        cars = (staged.where(F.col("pos").isNotNull()).join(chosen, ["snapshot_id", "landed_row"])
                .withColumn("number", F.col("cars_before") + F.col("pos") + 1)
                .withColumnRenamed("polled_at", "timestamp"))
        cars.select(*CARS.fieldNames()).write.mode("overwrite").parquet(f"{self.cars_path}/batch={int(batch_id)}")
        self._number(batch_id)
        remove_own(self.spark, staging)
