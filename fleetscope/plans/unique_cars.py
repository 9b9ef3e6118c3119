"""Distinct cars over any span of days, from one small summary per day.

A day's summary is a HyperLogLog sketch of its car ids.  Its size is bounded,
whatever the number of cars, and sketches of several days can be merged without
counting a car twice, which daily counts cannot.  Adding readings again, or in
other batches, changes no summary.
"""

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from fleetscope.functions.times import day_of
from fleetscope.sources.storage import VersionedTable

#: log2 of a sketch's slots: 16384 slots, for a standard error of about 0.8 %.
LOG_SLOTS = 14

SUMMARIES = T.StructType([T.StructField("day", T.DateType()), T.StructField("cars", T.BinaryType())])


class DailyCarSummaries:
    """The stored table of daily summaries."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root, SUMMARIES)

    def read(self) -> DataFrame:
        return self.table.read()

    def add(self, readings: DataFrame) -> DataFrame:
        """Merge the cars of new readings into the summaries of their days and
        commit the next version.  Other days keep their summaries."""
        new = readings.groupBy(day_of("timestamp").alias("day")).agg(F.hll_sketch_agg("car_id", LOG_SLOTS).alias("_new"))
        merged = F.coalesce(F.hll_union("cars", "_new"), "cars", "_new")
        self.table.commit(self.read().join(new, "day", "full").select("day", merged.alias("cars")),
                          max(self.table.versions(), default=-1) + 1)
        return self.read()


def unique_cars_any_period(summaries: DataFrame) -> DataFrame:
    """Estimated distinct cars for every pair of days with readings, first and
    last day included.  The days that follow a first day are merged one after
    another, each once."""
    firsts = summaries.select(F.col("day").alias("first_day"))
    spans = firsts.join(summaries.withColumnRenamed("day", "last_day"), F.col("first_day") <= F.col("last_day"))
    so_far = F.hll_union_agg("cars").over(Window.partitionBy("first_day").orderBy("last_day"))
    return spans.select("first_day", "last_day", F.hll_sketch_estimate(so_far).cast("double").alias("est_cars"))
