"""Fuel consumption events kept correct while readings stream in, late ones
included.

A reading that lands between two stored readings of its car changes the
pairs around it: the old pair's event, if any, no longer holds, and the new
pairs may give events.  Each micro-batch therefore

1. stores its new readings (``readings/batch=<n>``, readings seen before are
   skipped, so a replayed file adds nothing);
2. finds, per car with new readings, the stored reading just before the
   earliest new one (the anchor);
3. recomputes the pairs of the car's readings from the anchor on, old and
   new, with the sliced pair operator, and writes the event state of every
   reading after the anchor to ``events/batch=<n>``: its event, or a
   tombstone saying it has none.

The event table is the newest entry per reading id with an event.  Rewriting
a batch's partitions on replay keeps it exact across crashes and restarts;
the stream's checkpoint keeps which input files were processed.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from fleetscope import schema
from fleetscope.operators.ordering import ROWS_PER_SLICE, order_key, with_previous
from fleetscope.operators.pairs import drop_amount
from fleetscope.sources.storage import VersionedTable, exists

HISTORY = T.StructType([schema.READINGS[c] for c in ("id", "timestamp", "car_id", "fuel", "available")]
                       + [T.StructField("batch", T.LongType())])
EVENT_LOG = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("car_id", T.LongType()),
    T.StructField("has_event", T.BooleanType()),
    T.StructField("consumption", T.DoubleType()),
    T.StructField("prev_ts", T.TimestampNTZType()),
    T.StructField("curr_ts", T.TimestampNTZType()),
    T.StructField("batch", T.LongType()),
])


TAILS = T.StructType([
    T.StructField("car_id", T.LongType()),
    T.StructField("first_key", T.DecimalType(38, 0)),
    T.StructField("last_key", T.DecimalType(38, 0)),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("id", T.LongType()),
    T.StructField("fuel", T.DoubleType()),
    T.StructField("available", T.BooleanType()),
])

_COLS = ["id", "timestamp", "car_id", "fuel", "available"]


class ConsumptionEventTable:
    """Readings seen so far, each car's stored tail, and the event log."""

    def __init__(self, spark: SparkSession, root: str, min_drop: float = 0.1,
                 rows_per_slice: int = ROWS_PER_SLICE, lookback_hours: float = 48.0):
        self.spark = spark
        self.history_path = f"{root}/readings"
        self.log_path = f"{root}/events"
        self.tails = VersionedTable(spark, f"{root}/tails", TAILS)
        self.min_drop = min_drop
        self.rows_per_slice = rows_per_slice
        self.lookback_hours = lookback_hours

    def ensure(self) -> "ConsumptionEventTable":
        for path, s in ((self.history_path, HISTORY), (self.log_path, EVENT_LOG)):
            if not exists(self.spark, path):
                self.spark.createDataFrame([], s).write.mode("append").partitionBy("batch").parquet(path)
        return self

    def _read(self, path, s, before=None, only=None) -> DataFrame:
        df = self.spark.read.schema(s).parquet(path)
        if before is not None:
            df = df.where(F.col("batch") < F.lit(before))
        if only is not None:
            df = df.where(F.col("batch") == F.lit(only))
        return df

    def _write(self, df: DataFrame, path: str, batch_id: int) -> None:
        # the folder of the batch itself, so that a rerun without rows clears it too
        df.drop("batch").write.mode("overwrite").parquet(f"{path}/batch={int(batch_id)}")

    def history(self, before=None, only=None) -> DataFrame:
        return self._read(self.history_path, HISTORY, before, only).drop("batch")

    def events(self) -> DataFrame:
        """Current consumption events: the newest log entry of each reading."""
        log = self._read(self.log_path, EVENT_LOG)
        fields = ("car_id", "has_event", "consumption", "prev_ts", "curr_ts")
        newest = log.groupBy("reading_id").agg(*[F.max_by(c, "batch").alias(c) for c in fields])
        return newest.where(F.col("has_event")).select("car_id", "reading_id", "consumption", "prev_ts", "curr_ts")

    def _anchors_of_late_cars(self, earlier: DataFrame, late: DataFrame, first_new_ts) -> DataFrame:
        """Stored rows from the anchor on, for cars whose new readings fall
        before their stored tail.  The anchor is looked for within
        ``lookback_hours`` before the earliest late reading (a time filter the
        scan can prune on); cars whose anchor is older are scanned whole."""
        lower = first_new_ts - datetime.timedelta(hours=self.lookback_hours)
        recent = earlier.where(F.col("timestamp") >= F.lit(lower)).join(
            late.select("car_id", "_first_new"), "car_id")
        found = (recent.where(order_key() < F.col("_first_new")).groupBy("car_id")
                 .agg(F.max(order_key()).alias("_anchor")))
        missing = (late.where(F.col("first_key") < F.col("_first_new")).select("car_id", "_first_new")
                   .join(found, "car_id", "left_anti"))
        rows = (recent.drop("_first_new").join(found, "car_id").where(order_key() >= F.col("_anchor"))
                .select(*_COLS, "_anchor"))
        if missing.limit(1).count():
            whole = earlier.join(missing, "car_id")
            older = (whole.where(order_key() < F.col("_first_new")).groupBy("car_id")
                     .agg(F.max(order_key()).alias("_anchor")))
            rows = rows.unionByName(whole.drop("_first_new").join(older, "car_id")
                                    .where(order_key() >= F.col("_anchor")).select(*_COLS, "_anchor"))
        no_anchor = recent.join(late.where(F.col("first_key") >= F.col("_first_new")).select("car_id"), "car_id")
        return rows.unionByName(no_anchor.select(*_COLS, F.lit(None).cast("decimal(38,0)").alias("_anchor")))

    def process(self, readings: DataFrame, batch_id: int) -> None:
        """Fold one batch of readings into the history and the event log."""
        self.ensure()
        earlier = self.history(before=batch_id)
        batch = readings.select(*_COLS).dropDuplicates(["id"])
        lowest = batch.agg(F.min("id")).first()[0]
        if lowest is not None:
            seen = earlier.where(F.col("id") >= F.lit(lowest)).select("id")
            batch = batch.join(seen, "id", "left_anti")
        self._write(batch, self.history_path, batch_id)
        new = self.history(only=batch_id)
        tails = self.tails.read(before=batch_id)
        starts = new.groupBy("car_id").agg(F.min(order_key()).alias("_first_new"),
                                           F.min("timestamp").alias("_first_ts"))
        info = starts.join(tails, "car_id", "left")
        in_order = info.where(F.col("last_key") < F.col("_first_new"))
        late = info.where(F.col("last_key") >= F.col("_first_new"))
        anchor_rows = in_order.select(*_COLS, F.col("last_key").alias("_anchor"))
        region = new.select(*_COLS, F.lit(None).cast("decimal(38,0)").alias("_anchor")).unionByName(anchor_rows)
        n_late, first_late_ts = late.agg(F.count(F.lit(1)), F.min("_first_ts")).first()
        if n_late:
            region = region.unionByName(self._anchors_of_late_cars(earlier, late, first_late_ts))
        anchors = region.groupBy("car_id").agg(F.max("_anchor").alias("_a"))
        region = region.drop("_anchor").join(anchors, "car_id").withColumnRenamed("_a", "_anchor")
        self._write(self._touched(region), self.log_path, batch_id)
        self._update_tails(tails, new, batch_id)

    def _update_tails(self, tails: DataFrame, new: DataFrame, batch_id: int) -> None:
        carried = ("timestamp", "id", "fuel", "available")
        fresh = new.groupBy("car_id").agg(
            F.min(order_key()).alias("first_key"), F.max(order_key()).alias("last_key"),
            *[F.max_by(c, order_key()).alias(c) for c in carried])
        merged = tails.unionByName(fresh).groupBy("car_id").agg(
            F.min("first_key").alias("first_key"), F.max("last_key").alias("last_key"),
            *[F.max_by(c, "last_key").alias(c) for c in carried])
        self.tails.commit(merged, batch_id)

    def _touched(self, region: DataFrame) -> DataFrame:
        """Event state of every region reading after its car's anchor."""
        p = with_previous(region, "car_id", "timestamp", "id", ["fuel", "available"], self.rows_per_slice)
        p = p.where(F.col("_anchor").isNull() | (order_key() > F.col("_anchor")))
        p = p.select("car_id", F.col("id").alias("reading_id"), F.col("prev_timestamp").alias("prev_ts"),
                     F.col("timestamp").alias("curr_ts"), "prev_fuel", F.col("fuel").alias("curr_fuel"),
                     "prev_available", "prev_id")
        has = F.col("consumption").isNotNull()
        return (p.withColumn("consumption", drop_amount(self.min_drop))
                .select("reading_id", "car_id", has.alias("has_event"), "consumption",
                        F.when(has, F.col("prev_ts")).alias("prev_ts"), F.when(has, F.col("curr_ts")).alias("curr_ts")))


def start_consumption_events(spark: SparkSession, landing: str, root: str, checkpoint: str,
                             available_now: bool = False, interval: str = "10 minutes",
                             max_files_per_trigger: int = None, min_drop: float = 0.1) -> StreamingQuery:
    """Start detecting consumption events in the readings landing in ``landing``."""
    table = ConsumptionEventTable(spark, root, min_drop).ensure()
    reader = spark.readStream.schema(schema.READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(landing).writeStream.foreachBatch(lambda df, bid: table.process(df, bid))
              .option("checkpointLocation", checkpoint).queryName("consumption_events"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()

