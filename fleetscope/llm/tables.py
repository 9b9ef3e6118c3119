"""Reading, staging and splitting helpers shared by the corpus operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetscope.session import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def staged(df: DataFrame, name: str, compression: str = "zstd") -> DataFrame:
    """``df`` written to a fresh folder below the shared checkpoint folder and
    read back.  Later steps then neither repeat the work behind it nor depend
    on the executors that did it."""
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``.  A
    null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def place(key: Column) -> Column:
    """A number from 0 to 1 that a key always gets, for samples that need no
    sorting: of n rows, about k have a place below k / n."""
    return F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / (1 << 30)
