"""The sliced per-car operators equal plain sequential definitions, with a
tiny slice size so that the hot car is cut into many slices."""

import datetime
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F, types as T

from fleetscope import schema
from fleetscope.operators.ordering import running_before, slice_cuts, time_slices, with_previous, with_sequence
from fleetscope.operators.pairs import reading_pairs, unavailable_spells

T0 = datetime.datetime(2025, 10, 26, 0, 0)


def make_readings(n=600, seed=7):
    """Made-up readings: car 1 holds about a third of the rows and is often
    listed twice in one poll; ids arrive partly out of time order."""
    rnd = random.Random(seed)
    rows, rid = [], 0
    for poll in range(n // 6):
        ts = T0 + datetime.timedelta(minutes=10 * poll, microseconds=rnd.choice([0, 1234]))
        cars = [1, 1] + rnd.sample(range(2, 12), 4)
        for car in cars:
            rid += rnd.choice([1, 1, 3])
            fuel = None if rnd.random() < 0.05 else round(rnd.uniform(0, 100), 1)
            rows.append((rid, ts if rnd.random() > 0.05 else ts - datetime.timedelta(hours=3), car,
                         fuel, rnd.random() < 0.6))
    rows.append((rid + 5, T0, 99, 50.0, True))  # a car with a single reading
    return pd.DataFrame(rows, columns=["id", "timestamp", "car_id", "fuel", "available"])


def _plain(v):
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v.item() if hasattr(v, "item") else v


def full(spark, pdf):
    rows = [tuple(_plain(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    fields = [schema.READINGS[c] if c in schema.READINGS.fieldNames() else None for c in pdf.columns]
    df = spark.createDataFrame(rows, T.StructType(fields))
    return df.select(*[F.col(c) if c in pdf.columns else F.lit(None).cast(schema.READINGS[c].dataType).alias(c)
                       for c in schema.READING_COLUMNS])


@pytest.fixture(scope="module")
def pdf():
    return make_readings()


def brute_pairs(pdf):
    out = []
    for car, g in pdf.sort_values(["timestamp", "id"]).groupby("car_id"):
        g = g.reset_index(drop=True)
        for i in range(1, len(g)):
            out.append((car, g.id[i], g.id[i - 1], g.fuel[i - 1], g.fuel[i], g.available[i - 1]))
    return sorted(out)


@pytest.mark.parametrize("rows_per_slice", [1, 7, 50, 1 << 20])
def test_pairs_equal_sequential(spark, pdf, rows_per_slice):
    got = reading_pairs(full(spark, pdf), rows_per_slice).toPandas()
    rows = sorted((r.car_id, r.reading_id, r.prev_id, None if pd.isna(r.prev_fuel) else r.prev_fuel,
                   None if pd.isna(r.curr_fuel) else r.curr_fuel, r.prev_available) for r in got.itertuples())
    exp = [(a, b, c, None if pd.isna(d) else d, None if pd.isna(e) else e, f) for a, b, c, d, e, f in brute_pairs(pdf)]
    assert rows == exp
    assert len(got) == len(pdf) - pdf.car_id.nunique()


@pytest.mark.parametrize("rows_per_slice", [3, 1 << 20])
def test_sequence_equals_rank(spark, pdf, rows_per_slice):
    got = with_sequence(spark.createDataFrame(pdf), "car_id", "timestamp", "id",
                        rows_per_slice=rows_per_slice).toPandas()
    ordered = pdf.sort_values(["timestamp", "id"])
    expected = dict(zip(ordered.id, ordered.groupby("car_id").cumcount() + 1))
    assert dict(zip(got.id, got.seq)) == expected


def test_spells_equal_sequential(spark, pdf):
    got = unavailable_spells(full(spark, pdf), rows_per_slice=5).toPandas()
    exp = []
    for car, g in pdf.sort_values(["timestamp", "id"]).groupby("car_id"):
        run = []
        for r in list(g.itertuples()) + [None]:
            if r is not None and not r.available:
                run.append(r)
            elif run:
                exp.append((car, run[0].id, run[-1].id, len(run)))
                run = []
    assert sorted((r.car_id, r.first_id, r.last_id, r.readings) for r in got.itertuples()) == sorted(exp)


@pytest.mark.parametrize("bits", [0, 3, 20])
def test_running_before(spark, pdf, bits):
    df = spark.createDataFrame(pdf[["id", "timestamp", "fuel"]].fillna({"fuel": 1.0}))
    mx = running_before(df, "id", "timestamp", F.max, "m", bits).toPandas().sort_values("id")
    sm = running_before(df, "id", "fuel", F.sum, "s", bits).toPandas().sort_values("id")
    p = pdf.sort_values("id").fillna({"fuel": 1.0})
    exp_m = p.timestamp.cummax().shift(1)
    exp_s = p.fuel.cumsum().shift(1)
    assert list(mx.m.iloc[1:]) == list(exp_m.iloc[1:]) and pd.isna(mx.m.iloc[0])
    assert all(abs(a - b) < 1e-6 for a, b in zip(sm.s.iloc[1:], exp_s.iloc[1:])) and pd.isna(sm.s.iloc[0])


def test_with_previous_handles_equal_times_in_one_slice(spark):
    rows = pd.DataFrame({"k": [1] * 6, "ts": [T0] * 3 + [T0 + datetime.timedelta(hours=1)] * 3,
                         "id": [6, 5, 4, 3, 2, 1]})
    got = with_previous(spark.createDataFrame(rows), "k", "ts", "id", [], rows_per_slice=1).toPandas()
    prev = {i: (None if pd.isna(p) else int(p)) for i, p in zip(got.id, got.prev_id)}
    assert prev == {4: None, 5: 4, 6: 5, 1: 6, 2: 1, 3: 2}


def test_a_burst_is_cut_evenly(spark):
    """9,000 of 10,000 rows lie within nine seconds of a year."""
    burst = F.when(F.col("id") < 9000, F.col("id") / 1000).otherwise((F.col("id") - 8999) * 31536)
    rows = spark.range(10000).select("id", F.lit(1).alias("k"), F.timestamp_seconds(burst).alias("ts"))
    sizes = time_slices(rows, "k", "ts", slice_cuts(rows, "k", "ts", "id", 100)).groupBy("_slice").count().collect()
    assert max(r["count"] for r in sizes) <= 200 and len(sizes) == 100
