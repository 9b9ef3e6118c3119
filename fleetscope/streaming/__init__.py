"""Structured Streaming jobs: continuous ingest of landed snapshots, a running
fleet summary and consumption events kept correct under late readings."""
