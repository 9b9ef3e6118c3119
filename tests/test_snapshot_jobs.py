"""Snapshot jobs against a plain-Python statement of the rules, on the sf0.01
and odd tables."""

import json
import os

import duckdb
import pandas as pd
import pytest

from fleetscope import jobs, schema
from tests import ingest_rules as R
from tests.compare import assert_same_rows


def _tables(data_dir, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no tables in {path}")
    return path


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    tables = _tables(data_dir, request.param)
    snaps = pd.read_parquet(os.path.join(tables, "snapshots.parquet"))
    polls = R.checked(snaps)
    return tables, polls, R.readings(polls)


def test_rejects(spark, case):
    tables, polls, _ = case
    expected = polls[polls["reason"].notna()][["snapshot_id", "zone", "polled_at", "status", "reason"]]
    assert_same_rows(jobs.snapshot_rejects(spark, tables).toPandas(), expected)


def test_receipts(spark, case):
    tables, polls, _ = case
    expected = polls[polls["reason"].isna()][["snapshot_id", "zone", "polled_at", "n_cars"]].astype({"n_cars": "int64"})
    assert_same_rows(jobs.snapshot_receipts(spark, tables).toPandas(), expected)


def _json_equal(a, b):
    return json.loads(a) == json.loads(b)


def test_explode_cars(spark, case):
    tables, polls, _ = case
    rows = []
    for p in polls.itertuples():
        doc = p.doc
        if p.status < 400 and isinstance(doc, dict) and isinstance(doc.get("cars"), list):
            rows += [(p.snapshot_id, i, json.dumps(c)) for i, c in enumerate(doc["cars"])]
    actual = jobs.explode_cars(spark, tables).toPandas().sort_values(["snapshot_id", "pos"])
    assert len(actual) == len(rows)
    for (sid, pos, text), got in zip(rows, actual.itertuples()):
        assert (got.snapshot_id, got.pos) == (sid, pos)
        assert _json_equal(got.car_json, text)


def _canonical(v):
    """JSON text in a text column compares by value, other text exactly."""
    if isinstance(v, str) and v[:1] in "[{":
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def _comparable(df):
    df = df.copy()
    for c in ("lat", "lng", "location", "reg_plate", "last_update"):
        df[c] = [_canonical(v) for v in df[c]]
    return df


def test_ingest_snapshots(spark, case):
    tables, _, expected = case
    actual = jobs.ingest_snapshots(spark, tables).toPandas()
    cols = list(schema.READING_COLUMNS)
    assert_same_rows(_comparable(actual), _comparable(expected[cols]))


def test_zone_reported_mismatch(spark, case):
    tables, _, r = case
    m = r[r["zone_id"].notna() & (r["zone_id"] != r["_zone"])]
    expected = pd.DataFrame({"snapshot_id": m["_snapshot_id"], "pos": m["_pos"].astype("int32"),
                             "car_id": m["car_id"], "zone": m["_zone"], "zone_id": m["zone_id"].astype("int64")})
    assert_same_rows(jobs.zone_reported_mismatch(spark, tables).toPandas(), expected)


def test_append_snapshots_to_readings(spark, case):
    tables, _, _ = case
    existing = pd.read_parquet(os.path.join(tables, "car_readings.parquet"))
    polls = R.checked(pd.read_parquet(os.path.join(tables, "snapshots.parquet")))
    added = R.readings(polls, high_water=int(existing["id"].max()) if len(existing) else 0)
    expected = pd.concat([existing, added[list(schema.READING_COLUMNS)]], ignore_index=True)
    actual = jobs.append_snapshots_to_readings(spark, tables).toPandas()
    assert_same_rows(_comparable(actual), _comparable(expected))


def test_repeated_bodies_gaps_and_coverage(spark, case):
    tables, polls, _ = case
    ok = polls[polls["reason"].isna()]
    nonempty = ok[ok["n_cars"] > 0].sort_values("snapshot_id")
    first = nonempty.groupby("body")["snapshot_id"].transform("min")
    rep = nonempty[nonempty["snapshot_id"] > first].assign(first_snapshot_id=first)
    assert_same_rows(jobs.repeated_snapshot_bodies(spark, tables).toPandas(),
                     rep[["snapshot_id", "first_snapshot_id", "zone", "polled_at"]])

    gaps = []
    for zone, g in ok.sort_values(["polled_at", "snapshot_id"]).groupby("zone"):
        g = g.reset_index(drop=True)
        for i in range(1, len(g)):
            minutes = (g.polled_at[i] - g.polled_at[i - 1]).total_seconds() / 60
            if minutes > 20:
                gaps.append((zone, g.snapshot_id[i - 1], g.snapshot_id[i], g.polled_at[i - 1], g.polled_at[i], minutes))
    expected = pd.DataFrame(gaps, columns=["zone", "prev_snapshot_id", "snapshot_id", "prev_polled_at", "polled_at",
                                           "gap_minutes"])
    assert_same_rows(jobs.snapshot_poll_gaps(spark, tables).toPandas(), expected)

    requests = pd.read_parquet(os.path.join(tables, "poll_requests.parquet"))
    landed = polls[polls["request_id"].notna()]
    n_snap = landed.groupby("request_id").size()
    n_ok = landed[landed["reason"].isna()].groupby("request_id").size()
    cov = requests.assign(n_snapshots=requests["request_id"].map(n_snap).fillna(0).astype("int64"),
                          n_accepted=requests["request_id"].map(n_ok).fillna(0).astype("int64"))
    cov["landed"] = cov["n_snapshots"] > 0
    assert_same_rows(jobs.poll_coverage(spark, tables).toPandas(), cov)
