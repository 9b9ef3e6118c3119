"""Plan shapes that matter at scale: filters and column pruning reach the
Parquet scan, the pair operator shuffles once when no car needs slicing, and
the approximate aggregates stay within their stated error."""

import os

import pandas as pd
import pytest


from fleetscope import jobs
from fleetscope.operators.pairs import reading_pairs
from fleetscope.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_car_filter_reaches_scan(spark, tables):
    p = plan(jobs.car_history(spark, tables, 4077))
    assert "PushedFilters: [IsNotNull(car_id), EqualTo(car_id,4077)]" in p


def test_stats_read_only_needed_columns(spark, tables):
    p = plan(jobs.fleet_stats(spark, tables))
    assert "ReadSchema: struct<timestamp:timestamp_ntz,car_id:bigint>" in p


def test_building_a_query_starts_no_job(spark, tables):
    spark.sparkContext.setJobGroup("building", "no job expected")
    built = [job(spark, tables) for job in (jobs.reading_pairs, jobs.unavailable_spells, jobs.car_history,
                                            jobs.consumption_summary)]
    assert len(built) == 4
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")


def test_pairs_shuffle_readings_once_without_hot_cars(spark, tables):
    pairs = reading_pairs(read_table(spark, tables, "car_readings"))
    pairs.collect()
    final = plan(pairs).split("== Initial Plan ==")[0]
    sorted_rows = [line for line in final.splitlines() if "Exchange hashpartitioning(" in line]
    assert len(sorted_rows) == 1
    assert final.count("Scan parquet") == 1
    assert "SinglePartition" not in final


def test_pairs_read_readings_twice_with_hot_cars(spark, tables):
    pairs = reading_pairs(read_table(spark, tables, "car_readings"), rows_per_slice=50)
    assert len(pairs.collect()) > 0
    scans = plan(pairs).split("== Initial Plan ==")[0].count("Scan parquet")
    assert scans == 2


@pytest.mark.parametrize("job", [jobs.snapshot_rejects, jobs.snapshot_receipts, jobs.explode_cars,
                                 jobs.repeated_snapshot_bodies, jobs.poll_coverage])
def test_bodies_are_never_sorted_or_shuffled(spark, tables, job):
    text = job(spark, tables)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moves = [part for part in text.split("\n\n") if any(f") {op}" in part.split("\n")[0] for op in ("Sort", "Exchange"))]
    assert moves and not any("body#" in part for part in moves)


def test_approx_unique_cars_within_five_percent(spark, tables):
    est = jobs.approx_unique_cars_daily(spark, tables).toPandas().set_index("day")["est_cars"]
    r = pd.read_parquet(os.path.join(tables, "car_readings.parquet"))
    exact = r.groupby(r["timestamp"].dt.date)["car_id"].nunique()
    assert set(est.index) == set(exact.index)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_fuel_quantiles_within_rank_tolerance(spark, tables):
    got = jobs.approx_fuel_quantiles_by_zone(spark, tables).toPandas()
    r = pd.read_parquet(os.path.join(tables, "car_readings.parquet"))
    r = r[r["fuel"].notna()]
    for row in got.itertuples():
        values = sorted(r[r["zone_id"].isna()]["fuel"] if pd.isna(row.zone_id) else r[r["zone_id"] == row.zone_id]["fuel"])
        n = len(values)
        assert row.n == n
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            target = -(-q * n // 1)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
