"""What was known about a car at a given moment."""

from pyspark.sql import DataFrame, Window, functions as F

from fleetscope.functions.times import micros_between
from fleetscope.operators.ordering import count_before, order_key

STATE = ("id", "timestamp", "fuel", "available", "location")


def state_when_watched(readings: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every watchlist row with its car's last reading by (timestamp, id) at or
    before ``added_at``; NULL if there is none.

    Each reading counts for the first moment at which its car was listed from
    then on, so a moment's readings are combined before the shuffle and none is
    paired with all moments.  A moment without readings of its own takes the
    state of the one before."""
    moments = watchlist.groupBy("car_id").agg(F.array_sort(F.collect_set("added_at")).alias("_moments"))
    listed = F.get("_moments", count_before("_moments", F.col("timestamp"), bits=31))
    latest = (readings.select("car_id", *STATE).join(moments, "car_id").withColumn("added_at", listed)
              .where(F.col("added_at").isNotNull()).groupBy("car_id", "added_at")
              .agg(F.max_by(F.struct(*STATE), order_key()).alias("_own")))
    so_far = F.last("_own", ignorenulls=True).over(Window.partitionBy("car_id").orderBy("added_at"))
    return (watchlist.join(latest, ["car_id", "added_at"], "left").withColumn("_r", so_far)
            .select("car_id", "added_at", "reason", F.col("_r.id").alias("reading_id"),
                    F.col("_r.timestamp").alias("reading_ts"), "_r.fuel", "_r.available", "_r.location",
                    (micros_between("_r.timestamp", "added_at") / F.lit(6e7)).alias("age_minutes")))
