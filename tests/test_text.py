"""Text rendering matches Python's formatting."""

import datetime
import random
import struct

from pyspark.sql import types as T

from fleetscope.functions.text import one_decimal, plate_key, python_float_text
from fleetscope.functions.times import hour_of, iso_text


def doubles():
    rnd = random.Random(3)
    vals = [0.0, -0.0, 80.0, 37.199999999999996, 0.1, 1e-05, 0.0001, 0.00012345, 1e16, 9999999999999998.0,
            1.5e300, -2.5e-300, 123456789.123, 1e22, 5e-324, 0.25, 2.675, 100.0, 1.0]
    vals += [rnd.uniform(-100, 100) for _ in range(200)]
    vals += [round(rnd.uniform(0, 100), 1) for _ in range(200)]
    vals += [struct.unpack("d", struct.pack("Q", rnd.getrandbits(62)))[0] for _ in range(200)]
    return vals


def test_python_float_text(spark):
    df = spark.createDataFrame([(v,) for v in doubles()], "x double")
    for r in df.select("x", python_float_text("x").alias("t"), one_decimal("x").alias("d")).collect():
        assert r.t == repr(r.x), (r.x, r.t)
        if abs(r.x) < 1e15:
            assert r.d == "%.1f" % r.x, (r.x, r.d)


def test_iso_text_and_hour(spark):
    ts = [datetime.datetime(2025, 10, 26, 2, 30, 0), datetime.datetime(2025, 10, 26, 2, 30, 0, 5),
          datetime.datetime(2024, 2, 29, 23, 59, 59, 999999)]
    df = spark.createDataFrame([(t,) for t in ts], T.StructType([T.StructField("t", T.TimestampNTZType())]))
    got = df.select("t", iso_text("t").alias("s"), hour_of("t").alias("h")).collect()
    for r in got:
        assert r.s == r.t.isoformat()
        assert r.h == r.t.replace(minute=0, second=0, microsecond=0)


def test_plate_key(spark):
    df = spark.createDataFrame([("xq 123bc",), ("XQ\t123 BC",), ("xq 123bc",)], "p string")
    assert {r.k for r in df.select(plate_key("p").alias("k")).collect()} == {"XQ123BC"}


def test_wall_clock_differences_ignore_session_zone(spark):
    from fleetscope.functions.times import epoch_micros, micros_between
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
    try:
        a, b = datetime.datetime(2025, 10, 26, 1, 50), datetime.datetime(2025, 10, 26, 3, 10)
        c = datetime.datetime(2025, 3, 30, 2, 30)
        df = spark.createDataFrame([(a, b, c)], "a timestamp_ntz, b timestamp_ntz, c timestamp_ntz")
        r = df.select(micros_between("a", "b").alias("d"), epoch_micros("c").alias("e")).first()
        assert r.d == 80 * 60 * 1000000
        assert r.e == int((c - datetime.datetime(1970, 1, 1)).total_seconds()) * 1000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
