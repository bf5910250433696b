"""Batch ingestion jobs that load landed data into the raw store, the topics and the catalogue."""
