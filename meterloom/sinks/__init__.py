"""Sinks for job output: Parquet tables, the raw store, topics and the run log."""
