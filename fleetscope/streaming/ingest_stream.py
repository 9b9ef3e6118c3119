"""Continuous ingest of landed snapshot files into the readings store.

Landed files are read as a stream with the declared snapshot schema.  Each
micro-batch is ingested by :meth:`ReadingsStore.ingest` under its batch id:
a batch rerun after a crash overwrites its own partitions, and polls stored
by earlier batches are skipped, so a file delivered twice adds nothing.  The
checkpoint keeps which files were processed, so a restart resumes where the
last committed batch ended.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetscope import schema
from fleetscope.functions.json_fields import allow_repeated_keys
from fleetscope.plans.ingest import ReadingsStore


def start_snapshot_ingest(spark: SparkSession, landing: str, store_root: str, checkpoint: str,
                          available_now: bool = False, interval: str = "10 minutes",
                          max_files_per_trigger: int = None) -> StreamingQuery:
    """Start ingesting snapshot files landing in ``landing``: every
    ``interval``, or once for everything available when ``available_now``."""
    allow_repeated_keys(spark)
    store = ReadingsStore(spark, store_root).ensure()
    reader = spark.readStream.schema(schema.SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    snapshots = reader.parquet(landing)

    def ingest_batch(batch, batch_id):
        store.ingest(batch, batch_id)

    writer = (snapshots.writeStream.foreachBatch(ingest_batch)
              .option("checkpointLocation", checkpoint).queryName("snapshot_ingest"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
