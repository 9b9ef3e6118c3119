"""Declared schemas of the stored tables.  Tables are read with these schemas,
never inferred."""

from pyspark.sql import types as T

READING_COLUMNS = (
    "id", "timestamp", "car_id", "lat", "lng", "location", "zone_id", "model_id",
    "reg_plate", "side_number", "fuel", "range", "available", "last_update",
)

READINGS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("timestamp", T.TimestampNTZType(), False),
    T.StructField("car_id", T.LongType(), False),
    T.StructField("lat", T.StringType()),
    T.StructField("lng", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("zone_id", T.LongType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("reg_plate", T.StringType()),
    T.StructField("side_number", T.LongType()),
    T.StructField("fuel", T.DoubleType()),
    T.StructField("range", T.LongType()),
    T.StructField("available", T.BooleanType(), False),
    T.StructField("last_update", T.StringType()),
])

SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType(), False),
    T.StructField("zone", T.LongType(), False),
    T.StructField("polled_at", T.TimestampNTZType(), False),
    T.StructField("status", T.IntegerType(), False),
    T.StructField("body", T.StringType()),
    T.StructField("request_id", T.LongType()),
])

POLL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("zone", T.LongType(), False),
    T.StructField("scheduled_at", T.TimestampNTZType(), False),
    T.StructField("kind", T.StringType(), False),
])

WATCHLIST = T.StructType([
    T.StructField("car_id", T.LongType(), False),
    T.StructField("added_at", T.TimestampNTZType(), False),
    T.StructField("reason", T.StringType()),
])

CONSUMPTION_EVENTS = T.StructType([
    T.StructField("car_id", T.LongType()),
    T.StructField("reading_id", T.LongType()),
    T.StructField("consumption", T.DoubleType()),
    T.StructField("prev_ts", T.TimestampNTZType()),
    T.StructField("curr_ts", T.TimestampNTZType()),
])

TABLES = {
    "car_readings": READINGS,
    "snapshots": SNAPSHOTS,
    "poll_requests": POLL_REQUESTS,
    "car_watchlist": WATCHLIST,
}
