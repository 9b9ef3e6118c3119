"""Reading the stored tables with their declared schemas."""

import os

from pyspark.sql import DataFrame, SparkSession

from fleetscope import schema


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Open one of the known tables (car_readings, snapshots, poll_requests,
    car_watchlist) with its declared schema."""
    return spark.read.schema(schema.TABLES[name]).parquet(table_path(base, name))


def scan_readings(spark: SparkSession, path: str) -> DataFrame:
    """Open a readings table stored at ``path``, projected to its 14 columns."""
    return spark.read.schema(schema.READINGS).parquet(path).select(*schema.READING_COLUMNS)


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (file sizes for a scan)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
