"""Hand-built readings with known answers: drops, flats, refuels, the strict
threshold in binary arithmetic, ties inside one poll, NULL fuel, a single
reading, the car cap, report lines and the empty table."""

import datetime

import pytest

from fleetscope import schema
from fleetscope.operators.pairs import consumption_events, reading_pairs


def at(minute):
    return datetime.datetime(2024, 1, 1, 10, minute)


# (id, minute, car_id, fuel, available); other columns NULL
GOLDEN = [
    (1, 0, 1, 80.0, True), (2, 0, 2, 60.0, True), (3, 0, 3, 50.1, True), (4, 0, 4, 0.3, True),
    (5, 0, 5, 90.0, True), (6, 0, 8, 44.0, True),
    (7, 10, 1, 75.5, True), (8, 10, 2, 58.0, False), (9, 10, 3, 50.0, True), (10, 10, 4, 0.2, True),
    (11, 10, 8, None, True),
    (12, 20, 1, 75.5, True), (13, 20, 2, 40.0, True), (14, 20, 4, 0.1, True), (15, 20, 8, 20.0, True),
    (16, 30, 1, 95.0, True), (17, 30, 5, 70.0, True), (18, 30, 6, 33.0, False), (19, 30, 7, 30.0, True),
    (20, 30, 7, 29.75, True),
]


def readings(spark, rows):
    data = [(i, at(m), car, None, None, None, None, None, None, None, fuel, None, avail, None)
            for i, m, car, fuel, avail in rows]
    return spark.createDataFrame(data, schema.READINGS)


@pytest.fixture(scope="module")
def golden(spark):
    return readings(spark, GOLDEN)


def test_events(golden):
    got = {r.reading_id: (r.car_id, r.consumption, r.prev_ts, r.curr_ts)
           for r in consumption_events(golden).collect()}
    assert got == {7: (1, 4.5, at(0), at(10)), 8: (2, 2.0, at(0), at(10)),
                   9: (3, 50.1 - 50.0, at(0), at(10)), 17: (5, 20.0, at(0), at(30)),
                   20: (7, 30.0 - 29.75, at(30), at(30))}
