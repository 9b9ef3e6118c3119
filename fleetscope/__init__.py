"""fleetscope: fleet telemetry analytics on Spark.

Snapshots of a car-sharing fleet (raw JSON answers of the fleet service) are
validated and turned into an append-only readings table; readings feed fleet
statistics, per-car histories, consumption and refuel events, availability
profiles and data-quality reports.  Every operator is a plain function from
DataFrames to a DataFrame; the jobs in :mod:`fleetscope.jobs` bind them to
tables stored as Parquet.
"""

__all__ = ["jobs"]
