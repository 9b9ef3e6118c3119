"""Results that must not depend on how and when input arrives."""

import datetime

import pandas as pd

from fleetscope import schema
from fleetscope.operators.fleet import fleet_stats
from fleetscope.operators.quality import parsed_positions
from fleetscope.plans.ingest import ReadingsStore, ingest_snapshots
from fleetscope.sources.collector import collect_snapshots
from fleetscope.streaming.ingest_stream import start_snapshot_ingest
from fleetscope.streaming.stats_stream import current_fleet_stats, start_fleet_stats

T0 = datetime.datetime(2025, 10, 1, 8, 10, 3)


def reading(spark, **values):
    values = {"timestamp": T0, "available": True} | values
    return spark.createDataFrame([tuple(values.get(f) for f in schema.READINGS.fieldNames())], schema.READINGS)


def test_fleet_summary_with_mixed_ids_and_a_file_delivered_twice(spark, data_dir, tmp_path):
    readings = spark.read.schema(schema.READINGS).parquet(f"{data_dir}/sf0.001/car_readings.parquet")
    landing = str(tmp_path / "landing")
    readings.repartition(3).write.parquet(landing)
    first = sorted((tmp_path / "landing").glob("part-*.parquet"))[0]
    (tmp_path / "landing" / "part-again.parquet").write_bytes(first.read_bytes())
    start_fleet_stats(spark, landing, str(tmp_path / "stats"), str(tmp_path / "progress"), available_now=True,
                      max_files_per_trigger=1).awaitTermination()
    assert current_fleet_stats(spark, str(tmp_path / "stats")).collect() == fleet_stats(readings).collect()


def test_polls_of_a_second_collector_run_are_kept(spark, tmp_path):
    def service(batch):
        # made-up answers with one car each
        return pd.DataFrame({"status": 200, "body": ['{"cars": [{"id": %d}]}' % i for i in batch.request_id],
                             "polled_at": [T0 + datetime.timedelta(seconds=int(i)) for i in batch.request_id]})

    store = ReadingsStore(spark, str(tmp_path / "store"))
    for run, ids in enumerate(([1, 2, 3], [4, 5, 6])):
        requests = spark.createDataFrame([(i, 1, T0, "schedule") for i in ids], schema.POLL_REQUESTS)
        found = collect_snapshots(requests, service, str(tmp_path / "landing"))
        assert sorted(r.request_id for r in found.collect()) == ids
        store.ingest(found, batch_id=run)
    assert sorted(r.car_id for r in store.readings().collect()) == [1, 2, 3, 4, 5, 6]


def test_rerun_without_accepted_polls_clears_the_batch(spark, tmp_path):
    # made-up answers: the first one has a car, its replacement is no JSON
    polls = [spark.createDataFrame([tuple({"snapshot_id": 1, "zone": 1, "polled_at": T0, "status": 200, "body": body}.get(f)
                                          for f in schema.SNAPSHOTS.fieldNames())], schema.SNAPSHOTS)
             for body in ('{"cars": [{"id": 5}]}', "broken")]
    store = ReadingsStore(spark, str(tmp_path / "store"))
    store.ingest(polls[0], batch_id=0)
    assert store.readings().count() == 1
    store.ingest(polls[1], batch_id=0)
    assert (store.readings().count(), store.quarantine().count()) == (0, 1)


def test_ingested_ids_do_not_depend_on_files(spark, data_dir, tmp_path):
    snapshots = spark.read.schema(schema.SNAPSHOTS).parquet(f"{data_dir}/sf0.001/snapshots.parquet")
    landing = str(tmp_path / "landing")
    snapshots.repartition(3).write.parquet(landing)
    start_snapshot_ingest(spark, landing, str(tmp_path / "store"), str(tmp_path / "progress"), available_now=True,
                          max_files_per_trigger=1).awaitTermination()
    streamed = ReadingsStore(spark, str(tmp_path / "store")).readings()
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, ingest_snapshots(snapshots).collect()))


def test_unusable_positions_are_null(spark):
    for text in ("n/a", "", "1,2,3", "50.1\x85", "1e1", None):
        row = parsed_positions(reading(spark, id=1, car_id=1, lat=text, lng="19.9")).first()
        assert (row.lat_deg, row.lng_deg) == (None, None), text
    assert parsed_positions(reading(spark, id=1, car_id=1, lat=" 50,25 ", lng="+19.9")).first().lat_deg == 50.25


def test_stored_ids_follow_the_polls_in_any_order_and_need_no_shuffle(spark, data_dir, tmp_path):
    snapshots = spark.read.schema(schema.SNAPSHOTS).parquet(f"{data_dir}/sf0.001/snapshots.parquet")
    expected = sorted(map(tuple, ingest_snapshots(snapshots).collect()), key=str)
    part = snapshots.snapshot_id % 3
    halves = snapshots.snapshot_id <= snapshots.selectExpr("percentile_approx(snapshot_id, 0.5)").first()[0]
    for name, batches in {"interleaved": [part == 2, part == 0, part == 1], "rising": [halves, ~halves],
                          "falling": [~halves, halves]}.items():
        store = ReadingsStore(spark, str(tmp_path / name))
        for batch_id, rows in enumerate(batches):
            store.ingest(snapshots.where(rows), batch_id)
        store.ingest(snapshots.where(batches[0]), 0)  # the first batch once more
        readings = store.readings()
        assert sorted(map(tuple, readings.collect()), key=str) == expected, name
        plan = readings._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastExchange" in plan and "Exchange hashpartitioning" not in plan
