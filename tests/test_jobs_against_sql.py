"""Every query stated in SQL returns the same rows as its Spark job, on the
sf0.01 tables and on the small tables with nulls and repeated keys."""

import os

import pytest

from fleetscope import jobs
from fleetscope.duckdb_sql import statements
from tests.compare import assert_same_rows, duckdb_result

STATEMENTS = statements()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, data_dir, name, folder):
    if folder == "odd":
        tables = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") \
            if not os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")
    else:
        tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no tables in {tables}")
    expected = duckdb_result(tables, STATEMENTS[name])
    actual = getattr(jobs, name)(spark, tables).toPandas()
    assert_same_rows(actual, expected, name)


def test_history_of_an_ordinary_and_an_unknown_car(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    sql = STATEMENTS["car_history"]
    ordinary = int(duckdb_result(tables, "SELECT min(car_id) AS c FROM car_readings WHERE car_id <> 4077").c[0])
    expected = duckdb_result(tables, sql.replace("car_id = 4077", f"car_id = {ordinary}"))
    assert len(expected) > 1
    assert_same_rows(jobs.car_history(spark, tables, ordinary).toPandas(), expected, "car_history")
    assert jobs.car_history(spark, tables, -1).count() == 0
