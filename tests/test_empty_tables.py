"""Every job runs on empty tables and returns its documented empty result."""

import inspect

import pytest

from fleetscope import jobs, schema


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    for name, s in schema.TABLES.items():
        spark.createDataFrame([], s).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if f.__module__ == jobs.__name__ and not n.startswith("_"))
ONE_ROW = {"fleet_stats": (0, None, None, 0), "consumption_summary": (0, 0, 0)}
LINES = {"stats_report_lines": 6, "consumption_report_lines": 6, "readings_quality_report": 11}


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty_dir, name):
    rows = getattr(jobs, name)(spark, empty_dir).collect()
    if name in ONE_ROW:
        assert [tuple(r) for r in rows] == [ONE_ROW[name]]
    elif name in LINES:
        assert len(rows) == LINES[name]
    else:
        assert rows == []
