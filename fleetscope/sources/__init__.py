"""Sources and sinks: Parquet tables, the batch-partitioned readings store and
the executor-side snapshot collector."""
