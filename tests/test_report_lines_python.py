"""The statistics report equals the lines Python's own formatting prints for
the same tables."""

import os

import pandas as pd
import pytest

from fleetscope import jobs


def python_lines(r: pd.DataFrame, n: int = 5):
    def iso(ts):
        return "None" if pd.isna(ts) else ts.to_pydatetime().isoformat()

    lines = [f"Total readings: {len(r):,}",
             f"From: {iso(r['timestamp'].min()) if len(r) else None}",
             f"To: {iso(r['timestamp'].max()) if len(r) else None}",
             f"Unique cars: {r['car_id'].nunique()}", "", f"Latest {n} readings:"]
    latest = r.sort_values(["timestamp", "id"], ascending=False).head(n)
    for row in latest.itertuples():
        fuel = None if pd.isna(row.fuel) else float(row.fuel)
        location = None if row.location is None or (not isinstance(row.location, str) and pd.isna(row.location)) \
            else row.location
        status = "available" if row.available else "unavailable"
        lines.append(f"  {iso(row.timestamp)} | Car {row.car_id} | {fuel}% fuel | {status} | {location}")
    return lines


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_stats_report_lines(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no tables in {tables}")
    r = pd.read_parquet(os.path.join(tables, "car_readings.parquet"))
    got = [x.line for x in jobs.stats_report_lines(spark, tables).orderBy("line_no").collect()]
    assert got == python_lines(r)
