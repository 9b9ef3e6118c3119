"""Streams, the latest-state table, the clustered layout and the collector,
on small made-up inputs: batches in any split, replays and restarts."""

import datetime
import json
import os
import random

import pandas as pd
import pytest


from fleetscope import schema
from fleetscope.operators.fleet import fleet_stats, latest_per_car
from fleetscope.operators.pairs import consumption_events
from fleetscope.operators.snapshots import staged_cars
from fleetscope.plans import ingest, layout
from fleetscope.plans.ingest import ReadingsStore, ingest_snapshots
from fleetscope.plans.layout import cluster_readings, read_clustered
from fleetscope.plans.state import LatestStateTable
from fleetscope.sources.collector import collect_snapshots
from fleetscope.streaming.consumption_stream import ConsumptionEventTable, start_consumption_events
from fleetscope.streaming.ingest_stream import start_snapshot_ingest
from fleetscope.sources.storage import VersionedTable
from fleetscope.streaming.stats_stream import CAR_TOTALS, current_fleet_stats, fold_batch, start_fleet_stats
from tests.test_ordering import full, make_readings

T0 = datetime.datetime(2025, 9, 15, 8, 0)


def _events(df):
    return sorted((r.car_id, r.reading_id, round(r.consumption, 9), r.prev_ts, r.curr_ts) for r in df.collect())


@pytest.fixture(scope="module")
def readings_pdf():
    return make_readings(420, seed=11)


@pytest.mark.parametrize("lookback_hours", [48.0, 0.001])
def test_consumption_table_with_late_batches_and_replays(spark, readings_pdf, tmp_path, lookback_hours):
    r = full(spark, readings_pdf)
    expected = _events(consumption_events(r))
    pdf = readings_pdf.sample(frac=1.0, random_state=5)  # arrival order unrelated to time
    table = ConsumptionEventTable(spark, str(tmp_path / "events"), rows_per_slice=9, lookback_hours=lookback_hours)
    parts = [pdf.iloc[i::4] for i in range(4)]
    for batch_id, part in enumerate(parts):
        table.process(full(spark, part), batch_id)
        if batch_id == 1:
            table.process(full(spark, part), batch_id)  # a batch rerun after a crash
    table.process(full(spark, parts[0]), 4)  # a file delivered again
    assert _events(table.events()) == expected


def _land(spark, df, path, n):
    rows = df.toPandas()
    for i, idx in enumerate(range(0, len(rows), max(1, len(rows) // n))):
        spark.createDataFrame(rows.iloc[idx: idx + max(1, len(rows) // n)], df.schema) \
            .coalesce(1).write.mode("append").parquet(path)


def test_consumption_and_stats_streams_restart(spark, readings_pdf, tmp_path):
    r = full(spark, readings_pdf)
    landing, work = str(tmp_path / "landing"), str(tmp_path)
    ordered = r.orderBy("id")
    rows = ordered.toPandas()
    half = len(rows) // 2
    full(spark, rows.iloc[:half]).coalesce(1).write.mode("append").parquet(landing)
    for start, root in ((start_consumption_events, "ev"), (start_fleet_stats, "st")):
        start(spark, landing, f"{work}/{root}", f"{work}/{root}-cp", available_now=True,
              max_files_per_trigger=1).awaitTermination()
    full(spark, rows.iloc[half:]).coalesce(1).write.mode("append").parquet(landing)
    full(spark, rows.iloc[:10]).coalesce(1).write.mode("append").parquet(landing)
    for start, root in ((start_consumption_events, "ev"), (start_fleet_stats, "st")):
        start(spark, landing, f"{work}/{root}", f"{work}/{root}-cp", available_now=True,
              max_files_per_trigger=1).awaitTermination()
    assert _events(ConsumptionEventTable(spark, f"{work}/ev").events()) == _events(consumption_events(r))
    assert tuple(current_fleet_stats(spark, f"{work}/st").first()) == tuple(fleet_stats(r).first())


def test_stats_batches_replayed(spark, readings_pdf, tmp_path):
    r = full(spark, readings_pdf)
    table = VersionedTable(spark, str(tmp_path / "totals"), CAR_TOTALS)
    rows = readings_pdf.sort_values("id")
    parts = [rows.iloc[:100], rows.iloc[100:250], rows.iloc[250:]]
    for batch_id, part in enumerate(parts):
        fold_batch(table, full(spark, part), batch_id)
        fold_batch(table, full(spark, part), batch_id)
    fold_batch(table, full(spark, parts[1]), 3)
    assert tuple(current_fleet_stats(spark, str(tmp_path / "totals")).first()) == tuple(fleet_stats(r).first())


def _snapshot_rows(n_polls=40, seed=2):
    """Made-up polls: some rejected, some delivered twice, some empty."""
    rnd = random.Random(seed)
    rows = []
    for sid in range(1, n_polls + 1):
        cars = [{"id": c, "fuel": rnd.choice([rnd.uniform(0, 100), "n/a", None]), "available": rnd.random() < .5}
                for c in rnd.sample(range(1, 30), rnd.randint(0, 6))]
        body = {"cars": cars}
        status = 200
        if sid % 11 == 0:
            status = 503
        text = json.dumps(body) if sid % 13 else '{"cars": [{"id": 1}'
        rows.append((sid * 10, 1, T0 + datetime.timedelta(minutes=10 * sid), status, text, sid))
        if sid % 7 == 0:
            rows.append(rows[-1])
    return rows


def test_ingest_store_replay_and_stream(spark, tmp_path):
    snaps = spark.createDataFrame(_snapshot_rows(), schema.SNAPSHOTS)
    expected = sorted(map(tuple, ingest_snapshots(snaps).collect()))
    store = ReadingsStore(spark, str(tmp_path / "store")).ensure()
    store.ingest(snaps.where("snapshot_id <= 200"), 0)
    store.ingest(snaps.where("snapshot_id <= 200"), 0)
    store.ingest(snaps.where("snapshot_id > 200"), 1)
    store.ingest(snaps, 2)
    assert sorted(map(tuple, store.readings().collect())) == expected
    assert store.quarantine().count() == snaps.dropDuplicates(["snapshot_id"]).where("status >= 400 or snapshot_id % 130 = 0").count()

    landing = str(tmp_path / "landing")
    rows = _snapshot_rows()
    for lo, hi in ((0, 15), (15, 30), (30, len(rows)), (0, 15)):
        spark.createDataFrame(rows[lo:hi], schema.SNAPSHOTS).coalesce(1).write.mode("append").parquet(landing)
    root, cp = str(tmp_path / "streamed"), str(tmp_path / "cp")
    start_snapshot_ingest(spark, landing, root, cp, available_now=True, max_files_per_trigger=1).awaitTermination()
    start_snapshot_ingest(spark, landing, root, cp, available_now=True, max_files_per_trigger=1).awaitTermination()
    assert sorted(map(tuple, ReadingsStore(spark, root).readings().collect())) == expected


def test_polls_landed_again_are_not_parsed(spark, tmp_path, monkeypatch):
    parsed = []

    def counted(landed, keep=()):
        parsed.append(landed.count())
        return staged_cars(landed, keep)

    monkeypatch.setattr(ingest, "staged_cars", counted)
    snaps = spark.createDataFrame(_snapshot_rows(), schema.SNAPSHOTS)
    store = ReadingsStore(spark, str(tmp_path / "store"))
    first = snaps.where("snapshot_id <= 200")
    for batch_id, batch in enumerate((first, first, snaps)):
        store.ingest(batch, batch_id)
    assert parsed == [first.count(), 0, snaps.count() - first.count()]
    assert sorted(map(tuple, store.readings().collect())) == sorted(map(tuple, ingest_snapshots(snaps).collect()))


def test_latest_state_any_order(spark, readings_pdf, tmp_path):
    r = full(spark, readings_pdf)
    expected = sorted(map(tuple, latest_per_car(r).collect()))
    table = LatestStateTable(spark, str(tmp_path / "state"))
    pdf = readings_pdf.sample(frac=1.0, random_state=1)
    for part in (pdf.iloc[200:], pdf.iloc[:200], pdf.iloc[50:120]):
        table.merge(full(spark, part))
    assert sorted(map(tuple, table.read().collect())) == expected


def test_cluster_layout(spark, readings_pdf, tmp_path):
    r = full(spark, readings_pdf)
    path = str(tmp_path / "clustered")
    cluster_readings(r, path, files=4)
    back = read_clustered(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, r.collect()))
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    keys = []
    for f in files:
        part = pd.read_parquet(os.path.join(path, f))
        k = list(zip(part.car_id, part.timestamp, part.id))
        assert k == sorted(k)
        keys += k
    assert keys == sorted(keys)


def test_cluster_files_hold_bounded_rows(spark, readings_pdf, tmp_path, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_FILE", 100)
    r = full(spark, readings_pdf)
    path = str(tmp_path / "clustered")
    cluster_readings(r, path)
    sizes = [len(pd.read_parquet(os.path.join(path, f))) for f in os.listdir(path) if f.endswith(".parquet")]
    assert sum(sizes) == len(readings_pdf) and max(sizes) <= 200


def test_collector_with_made_up_service(spark, tmp_path):
    requests = spark.createDataFrame([(i, 1, T0, "schedule") for i in range(1, 9)], schema.POLL_REQUESTS)

    def service(batch):
        # made-up answers: every third request fails
        return pd.DataFrame({"status": [503 if i % 3 == 0 else 200 for i in batch.request_id],
                             "body": ['{"cars": [{"id": %d}]}' % i for i in batch.request_id],
                             "polled_at": [T0 + datetime.timedelta(seconds=int(i)) for i in batch.request_id]})

    snaps = collect_snapshots(requests, service, str(tmp_path / "landing"), tasks=3).orderBy("snapshot_id")
    got = [(r.request_id, r.status) for r in snaps.collect()]
    assert got == [(i, 503 if i % 3 == 0 else 200) for i in range(1, 9)]
    ids = [r.snapshot_id for r in snaps.collect()]
    assert ids == sorted(set(ids))
    assert ingest_snapshots(snaps).count() == 6


def test_http_transport_reports_failed_connections():
    from fleetscope.sources.collector import HttpTransport
    # nothing listens on this local port, so the connection is refused
    got = HttpTransport("http://127.0.0.1:9", timeout=2)(pd.DataFrame({"request_id": [1], "zone": [1]}))
    assert list(got["status"]) == [599] and got["body"].isna().all()


def test_ingest_stream_on_a_schedule(spark, tmp_path):
    rows = _snapshot_rows(12, seed=4)
    landing = str(tmp_path / "landing")
    spark.createDataFrame(rows, schema.SNAPSHOTS).coalesce(1).write.parquet(landing)
    root = str(tmp_path / "store")
    q = start_snapshot_ingest(spark, landing, root, str(tmp_path / "cp"), interval="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    expected = sorted(map(tuple, ingest_snapshots(spark.createDataFrame(rows, schema.SNAPSHOTS)).collect()))
    assert sorted(map(tuple, ReadingsStore(spark, root).readings().collect())) == expected
