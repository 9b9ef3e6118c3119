"""Rentals, jumps, hourly states and poll lateness on made-up rows."""

import datetime
import math

import pytest

from fleetscope import schema
from fleetscope.operators import movement as M


def at(hour, minute=0, day=1):
    return datetime.datetime(2025, 10, day, hour, minute)


@pytest.fixture(scope="module")
def readings(spark):
    # id, time, car, lat, lng, fuel, available: car 1 is rented twice, then stays away; car 2 is never rented
    rows = [(1, at(8, 50), 1, "50.00", "20.00", 80.0, True), (2, at(9, 0), 1, None, None, None, False),
            (3, at(9, 0), 1, None, None, 70.0, False), (4, at(11, 20), 1, "50.10", "20.00", 65.0, True),
            (5, at(11, 30), 1, "50.10", "20.00", 65.0, False), (6, at(11, 31), 1, "n/a", "20.00", None, True),
            (7, at(11, 40), 1, "50.10", "20.00", 60.0, False), (8, at(12, 10), 2, "50.00", "20.00", 9.0, True),
            (9, at(12, 10), 2, "50.10", "20.00", 9.0, True)]
    fields = schema.READINGS.fieldNames()
    return spark.createDataFrame([tuple(dict(zip(
        ("id", "timestamp", "car_id", "lat", "lng", "fuel", "available"), r)).get(f) for f in fields) for r in rows],
        schema.READINGS)


@pytest.mark.parametrize("rows_per_slice", [1, 1 << 20])
def test_trips(readings, rows_per_slice):
    trips = M.car_trip_segments(readings, rows_per_slice)
    first, second = sorted(trips.collect(), key=lambda t: t.start_id)
    assert (first.start_id, first.end_id, first.minutes, first.unavailable_readings, first.fuel_used) == (1, 4, 150, 2, 15)
    assert math.isclose(first.distance_km, 6371 * math.radians(0.1), rel_tol=1e-6)
    assert (second.start_id, second.end_id, second.unavailable_readings, second.fuel_used) == (4, 6, 1, None)
    assert (second.end_lat, second.end_lng, second.distance_km) == (None, None, None)
    flows = {tuple(f)[:6] for f in M.trip_flows_by_area(trips).collect()}
    assert flows == {(5000, 2000, 5010, 2000, 1, 1), (5010, 2000, None, None, 1, 1)}


def test_jumps(readings):
    assert [(j.prev_id, j.reading_id, j.elapsed_seconds) for j in M.car_position_jumps(readings).collect()] == [(8, 9, 0)]


def test_hourly_states(readings):
    assert sorted(tuple(r) for r in M.car_hourly_states(readings).drop("zone_id", "fuel").collect()) == [
        (1, at(9), 3, False, 0.0), (1, at(10), 3, False, 60.0), (1, at(11), 3, False, 120.0)]
    newest = M.car_hourly_states(readings.where("id <= 3")).drop("zone_id", "fuel").collect()
    assert [tuple(r) for r in newest] == [(1, at(9), 3, False, 0.0)]


def test_lateness_across_clock_changes(spark):
    # on 26 October 2025 clocks in Warsaw went back from 3:00 to 2:00; on 30 March they skipped 2:00 to 3:00
    back, skipped = at(2, 30, 26), datetime.datetime(2025, 3, 30, 2, 30)
    cases = [(at(0, 20, 26), back, 600.0), (at(0, 40, 26), back, 3000.0), (at(1, 50, 26), back, -1200.0),
             (at(10), at(12, 1), 60.0), (skipped, skipped, None)]
    requests = spark.createDataFrame([(i, 1, c[0], "schedule") for i, c in enumerate(cases)], schema.POLL_REQUESTS)
    polls = [(i, 1, c[1], 200, None, i) for i, c in enumerate(cases)]
    snapshots = spark.createDataFrame(polls + polls[:1] + [(99, 1, at(1), 200, None, None)], schema.SNAPSHOTS)
    found = M.poll_lateness(requests, snapshots).orderBy("snapshot_id").collect()
    assert [r.delay_seconds for r in found] == [c[2] for c in cases]
