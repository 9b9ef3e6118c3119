"""A per-car clustered copy of the readings table.

The copy is range-partitioned on ``(car_id, timestamp, id)`` and sorted
inside each file, so a car's history is contiguous and in time order, and
Parquet min/max statistics on ``car_id`` let a per-car query skip the other
files and row groups.  Range partitioning splits a car with a huge history
over several files instead of one bucket.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetscope import schema
from fleetscope.sources.tables import scan_readings

CLUSTER_KEY = ("car_id", "timestamp", "id")
# A task sorts the rows of one file.  Files are sized by rows, since sorted rows
# take far more memory than their compressed file.
ROWS_PER_FILE = 1 << 20


def cluster_readings(readings: DataFrame, path: str, files: int = None) -> None:
    """Write the readings to ``path`` clustered by car and time, about
    ``ROWS_PER_FILE`` rows per file unless ``files`` is given; the source is
    not touched."""
    n = files or max(1, -(-readings.count() // ROWS_PER_FILE))
    (readings.select(*schema.READING_COLUMNS)
     .repartitionByRange(n, *CLUSTER_KEY).sortWithinPartitions(*CLUSTER_KEY)
     .write.mode("errorifexists").parquet(path))


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    return scan_readings(spark, path)
