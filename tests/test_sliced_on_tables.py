"""On the real tables (a hot car, repeated listings, late polls) the sliced
path used for huge keys gives exactly the rows of the plain per-key window."""

import os

import pytest

from fleetscope.functions.json_fields import allow_repeated_keys
from fleetscope.operators import fleet as FL
from fleetscope.operators import pairs as P
from fleetscope.operators import snapshots as S
from fleetscope.operators.ordering import slice_cuts, time_slices
from fleetscope.sources.tables import read_table

SMALL = 200


@pytest.fixture(scope="module")
def readings(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.01"), "car_readings")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_only_the_hot_car_is_cut(readings):
    cuts = slice_cuts(readings, "car_id", "timestamp", "id", SMALL)
    sizes = time_slices(readings, "car_id", "timestamp", cuts).groupBy("car_id", "_slice").count().collect()
    assert all(r["count"] <= 2 * SMALL for r in sizes)
    assert len([r for r in sizes if r.car_id == 4077]) > 5
    assert all(r["_slice"] is None for r in sizes if r.car_id not in {c.car_id for c in cuts.collect()})


@pytest.mark.parametrize("op", [P.reading_pairs, P.unavailable_spells, P.refuel_events, P.location_changes])
def test_pair_operators(readings, op):
    assert rows(op(readings, rows_per_slice=SMALL)) == rows(op(readings))


def test_sequences(readings, spark, data_dir):
    watch = read_table(spark, os.path.join(data_dir, "sf0.01"), "car_watchlist")
    assert rows(FL.watchlist_readings(readings, watch, SMALL)) == rows(FL.watchlist_readings(readings, watch))
    assert rows(FL.car_history(readings, 4077, SMALL)) == rows(FL.car_history(readings, 4077))


def test_poll_gaps(spark, data_dir):
    allow_repeated_keys(spark)
    checked = S.poll_summary(read_table(spark, os.path.join(data_dir, "sf0.01"), "snapshots"))
    assert rows(S.snapshot_poll_gaps(checked, rows_per_slice=20)) == rows(S.snapshot_poll_gaps(checked))
