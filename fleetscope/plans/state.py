"""The per-car current-state table: each car's latest reading.

A merge combines the newest committed version with new readings and commits
the next version.  The combine keeps, per car, the reading that is last by
(timestamp, id); that choice is associative, commutative and idempotent, so
merging the same readings again, or in other batches and orders, gives the
same table, and an older reading never replaces a newer one.
"""

from pyspark.sql import DataFrame, SparkSession, types as T

from fleetscope import schema
from fleetscope.operators.fleet import latest_per_car
from fleetscope.sources.storage import VersionedTable

STATE_COLUMNS = ("car_id",) + tuple(c for c in schema.READING_COLUMNS if c != "car_id")
STATE = T.StructType([schema.READINGS[c] for c in STATE_COLUMNS])


def merge_latest(state: DataFrame, readings: DataFrame) -> DataFrame:
    """Upsert ``readings`` into ``state`` (both with reading columns)."""
    both = state.select(*schema.READING_COLUMNS).unionByName(readings.select(*schema.READING_COLUMNS))
    return latest_per_car(both).select(*STATE_COLUMNS)


class LatestStateTable:
    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root, STATE)

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, readings: DataFrame, version: int = None) -> DataFrame:
        """Merge new readings and commit them as ``version`` (default: the
        next one); the merge starts from the newest version before it."""
        if version is None:
            vs = self.table.versions()
            version = vs[-1] + 1 if vs else 0
        merged = merge_latest(self.table.read(before=version), readings)
        self.table.commit(merged, version)
        return self.read()
