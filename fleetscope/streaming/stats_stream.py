"""A fleet summary kept current as readings stream in.

Running totals per car (readings, first and last time) live in a
versioned table, one version per micro-batch.  A batch starts from the newest
version before its own, so a batch rerun after a crash rewrites the same
version, and the stream's checkpoint records which input was processed.
Every batch also keeps the ids that it counted, so a reading that is delivered
again, in whatever order files arrive, is skipped; copies inside one batch
count once.
The fleet summary is a small aggregate over the per-car table, and its
distinct car count is exact.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from fleetscope import schema
from fleetscope.sources.storage import VersionedTable, committed_versions

CAR_TOTALS = T.StructType([
    T.StructField("car_id", T.LongType()),
    T.StructField("readings", T.LongType()),
    T.StructField("first_ts", T.TimestampNTZType()),
    T.StructField("last_ts", T.TimestampNTZType()),
])

COUNTED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("car_id", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])


def fold_batch(table: VersionedTable, readings: DataFrame, batch_id: int) -> None:
    """Add one batch of readings to the per-car totals as version ``batch_id``."""
    counted = f"{table.root}/counted"
    earlier = [f"{counted}/batch={n}" for n in committed_versions(table.spark, counted, "batch=") if n < batch_id]
    fresh = readings.select("id", "car_id", "timestamp").dropDuplicates(["id"])
    if earlier:
        span = readings.agg(F.min("id"), F.max("id")).first()
        seen = table.spark.read.schema(COUNTED).parquet(*earlier)
        if span[0] is not None:
            seen = seen.where(F.col("id").between(*span))
        fresh = fresh.join(seen.select("id"), "id", "left_anti")
    own = f"{counted}/batch={batch_id}"
    fresh.write.mode("overwrite").parquet(own)
    added = table.spark.read.schema(COUNTED).parquet(own).groupBy("car_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    merged = (table.read(before=batch_id).unionByName(added).groupBy("car_id").agg(
        F.sum("readings").alias("readings"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")))
    table.commit(merged, batch_id)


def start_fleet_stats(spark: SparkSession, landing: str, root: str, checkpoint: str,
                      available_now: bool = False, interval: str = "10 minutes",
                      max_files_per_trigger: int = None) -> StreamingQuery:
    """Start keeping per-car totals of the readings landing in ``landing``."""
    reader = spark.readStream.schema(schema.READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = VersionedTable(spark, root, CAR_TOTALS)
    writer = (reader.parquet(landing).writeStream
              .foreachBatch(lambda batch, batch_id: fold_batch(table, batch, batch_id))
              .option("checkpointLocation", checkpoint).queryName("fleet_stats"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def current_fleet_stats(spark: SparkSession, root: str) -> DataFrame:
    """The fleet summary from the newest per-car totals."""
    cars = VersionedTable(spark, root, CAR_TOTALS).read()
    return cars.agg(F.coalesce(F.sum("readings"), F.lit(0)).cast("long").alias("total_readings"),
                    F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
                    F.count(F.lit(1)).alias("unique_cars"))
