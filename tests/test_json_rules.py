"""Snapshot validation and field conversion on made-up poll bodies."""

import datetime
import json

import pytest

from fleetscope import schema
from fleetscope.operators.snapshots import poll_summary
from fleetscope.plans.ingest import ingest_snapshots
from fleetscope.functions.json_fields import allow_repeated_keys

T = datetime.datetime(2024, 1, 1, 10, 0)


def snaps(spark, bodies, status=200):
    allow_repeated_keys(spark)
    rows = [(i + 1, 1, T, status if not isinstance(b, tuple) else b[0], b if not isinstance(b, tuple) else b[1], None)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schema.SNAPSHOTS)


FALSY = ["null", "false", "0", "0.0", "-0.0", "0e0", '""', "[]", "{}"]
TRUTHY = ["true", "1", "2.5", '"false"', '"0"', "[0]", '{"a":1}', '"yes"']


def test_available_truthiness(spark):
    cars = [f'{{"id": {i}, "available": {v}}}' for i, v in enumerate(FALSY + TRUTHY)] + ['{"id": 99}']
    body = '{"cars": [' + ", ".join(cars) + "]}"
    got = {r.car_id: r.available for r in ingest_snapshots(snaps(spark, [body])).collect()}
    assert got == {**{i: False for i in range(len(FALSY))},
                   **{len(FALSY) + i: True for i in range(len(TRUTHY))}, 99: False}


def test_conversions(spark):
    car = ('{"id": "7", "fuel": "55.5", "lat": 50.06, "lng": "19.9", "range": 12.5, "zoneId": "3.9",'
           ' "modelId": true, "sideNumber": -4.7, "location": {"b": [1, 2]}, "regPlate": false,'
           ' "lastUpdate": null, "Fuel": 1, "extra": {"x": 1}}')
    r = ingest_snapshots(snaps(spark, ['{"cars": [' + car + ', {"id": 8, "fuel": "abc", "range": "n/a"}]}'])) \
        .orderBy("id").collect()
    a, b = r
    assert (a.id, a.car_id, a.fuel, a.lat, a.lng, a.range, a.zone_id, a.model_id, a.side_number) == \
        (1, 7, 55.5, "50.06", "19.9", 12, 3, None, -4)
    assert json.loads(a.location) == {"b": [1, 2]} and a.reg_plate == "false" and a.last_update is None
    assert (b.id, b.car_id, b.fuel, b.range, b.available) == (2, 8, None, None, False)


@pytest.mark.parametrize("number,text", [
    ("19.94454399999999912", "19.944544"), ("1.5e-7", "1.5e-07"), ("-50.25", "-50.25"), ("50", "50"),
    ("0.1", "0.1"), ("12345678901234567890", "12345678901234567890"), ("50.0", "50.0"), ("1e2", "100.0"),
    ("12345678.5", "12345678.5"), ("0.0", "0.0"), ("1e30", "1e+30"), ("-7", "-7")])
def test_numbers_in_text_fields(spark, number, text):
    assert ingest_snapshots(snaps(spark, ['{"cars": [{"id": 1, "lat": %s}]}' % number])).first().lat == text


def test_large_numeric_strings_keep_every_digit(spark):
    texts = {"9007199254740993.0": 9007199254740993, " -7.9 ": -7, ".5": 0, "-.5": 0, "5.": 5, "1e3": 1000,
             "9223372036854775808": None, ".": None, "": None, "1 2": None}
    cars = ", ".join('{"id": %d, "range": "%s"}' % (i, t) for i, t in enumerate(texts))
    got = {r.car_id: r.range for r in ingest_snapshots(snaps(spark, ['{"cars": [' + cars + "]}"])).collect()}
    assert got == dict(enumerate(texts.values()))


def test_repeated_key_takes_last_value(spark):
    r = ingest_snapshots(snaps(spark, ['{"cars": [{"id": 1, "fuel": 10, "fuel": 20}], "cars": [{"id": 2, "fuel": 5}]}']))
    assert [(x.car_id, x.fuel) for x in r.collect()] == [(2, 5.0)]


@pytest.mark.parametrize("body,reason", [
    ((500, '<html>oops</html>'), "http_error"),
    ((404, None), "http_error"),
    ('{"cars": [{"id": 1}', "bad_json"),
    ('{"cars": []} trailing', "bad_json"),
    ('{"cars": []}]', "bad_json"),
    ('{"cars": []},"#end-of-body#"]garbage', "bad_json"),
    (None, "bad_json"),
    ("", "bad_json"),
    ("{}", "no_cars"),
    ('{"cars": null}', "no_cars"),
    ('{"cars": {"id": 1}}', "no_cars"),
    ("[1, 2]", "no_cars"),
    ('{"cars": [{"id": 1}, {"carId": 2}]}', "bad_car_id"),
    ('{"cars": [{"id": null}]}', "bad_car_id"),
    ('{"cars": [{"id": "unknown"}]}', "bad_car_id"),
    ('{"cars": [17]}', "bad_car_id"),
    ('{"cars": [{"id": true}]}', "bad_car_id"),
    ('{"cars": []}', None),
    ((301, '{"cars": [{"id": "4077.0"}]}'), None),
    (' {"cars": [{"id": 4077.0}]} \n', None),
    ('{"cars": [{"id": "12\u0085"}]}', "bad_car_id"),
    ('{"cars": [{"id": 1e30}]}', "bad_car_id"),
    ('{"cars": [{"id": "1e400"}]}', "bad_car_id"),
])
def test_rejection_reasons(spark, body, reason):
    polls = snaps(spark, [body])
    assert poll_summary(polls).first().reason == reason


@pytest.mark.parametrize("longest", [30, 10_000_000])
def test_bodies_with_long_strings(spark, monkeypatch, longest):
    """Made-up bodies with a string that is longer than the JSON parser takes."""
    from fleetscope.functions import json_fields
    monkeypatch.setattr(json_fields, "LONGEST_STRING", longest)
    long = "x" * (2 * longest + 1_000_000) + '\\"\\u00f3\\\\'
    body = '{"note": "%s", "cars": [{"id": 1, "lat": [1, 2], "location": "a \\"b\\" c"}, {"id": "2"}]}'
    cars = ingest_snapshots(snaps(spark, [body % long])).orderBy("id").collect()
    assert [(r.car_id, r.lat, r.location) for r in cars] == [(1, "[1,2]", 'a "b" c'), (2, None, None)]
    assert poll_summary(snaps(spark, [body % (long + "\n")])).first().reason == "bad_json"


def test_whole_poll_rejected_and_ids_continue(spark):
    bodies = ['{"cars": [{"id": 1}, {"id": 2}]}', '{"cars": [{"id": 3}, {"id": null}]}', '{"cars": []}',
              '{"cars": [{"id": 4}, {"id": 4}]}']
    got = [(r.id, r.car_id) for r in ingest_snapshots(snaps(spark, bodies), high_water=10).orderBy("id").collect()]
    assert got == [(11, 1), (12, 2), (13, 4), (14, 4)]


def test_strict_ingest_raises_before_writing(spark, tmp_path):
    from fleetscope.plans.ingest import ReadingsStore
    store = ReadingsStore(spark, str(tmp_path / "store"))
    with pytest.raises(ValueError, match="bad_car_id"):
        store.ingest(snaps(spark, ['{"cars": [{"id": 1}]}', '{"cars": [{"id": null}]}']), 0, strict=True)
    assert store.readings().count() == 0 and store.polls().count() == 0


def test_stamp_gives_one_time_per_poll(spark):
    from fleetscope.operators.snapshots import stamp_snapshots
    at = datetime.datetime(2024, 1, 1, 9, 58, 12)
    stamped = stamp_snapshots(snaps(spark, ['{"cars": [{"id": 1}, {"id": 2}]}']), at)
    assert {r.timestamp for r in ingest_snapshots(stamped).collect()} == {at}
