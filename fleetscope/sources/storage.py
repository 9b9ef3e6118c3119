"""Folder listing through the Hadoop file system of the session, so the same
code works for local folders and cluster storage."""

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return fs.exists(jpath)


def child_names(spark: SparkSession, path: str) -> list:
    """Names of the entries directly under ``path``; empty if it is absent."""
    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def committed_versions(spark: SparkSession, path: str, prefix: str = "v=") -> list:
    """Sorted version numbers of ``<path>/<prefix><n>`` folders whose write
    completed (they hold a ``_SUCCESS`` marker)."""
    out = []
    for name in child_names(spark, path):
        if name.startswith(prefix) and name[len(prefix):].isdigit():
            if exists(spark, f"{path}/{name}/_SUCCESS"):
                out.append(int(name[len(prefix):]))
    return sorted(out)


class VersionedTable:
    """A table kept as whole versions ``<root>/v=<n>``; readers see the newest
    version whose write completed.  Rewriting version ``n`` (after a failed
    or replayed step) replaces it."""

    def __init__(self, spark: SparkSession, root: str, schema):
        self.spark = spark
        self.root = root
        self.schema = schema

    def versions(self) -> list:
        return committed_versions(self.spark, self.root)

    def read(self, before: int = None):
        vs = [v for v in self.versions() if before is None or v < before]
        if not vs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={vs[-1]}")

    def commit(self, df, version: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/v={version}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller created in the same run, under a new
    name that it made up for it."""
    jpath, fs = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
