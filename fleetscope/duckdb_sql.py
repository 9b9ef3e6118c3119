"""Plain SQL statements, in DuckDB's dialect, that state what a query returns.

Each ``<query>.sql`` file lies next to the module that implements the query
and reads the tables as views named ``car_readings``, ``snapshots``,
``poll_requests`` and ``car_watchlist``.  The test suite runs them with DuckDB
and compares the Spark jobs' results with theirs.
"""

from importlib import resources

_PACKAGES = ("fleetscope.operators", "fleetscope.plans", "fleetscope.streaming")


def statements() -> dict:
    """Query name -> SQL text, for every query stated in SQL."""
    out = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
