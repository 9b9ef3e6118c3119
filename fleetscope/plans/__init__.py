"""Multi-step jobs: ingest into the readings store, report lines, the
clustered readings layout and the per-car latest-state table."""
