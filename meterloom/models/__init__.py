"""Models trained on the ingested data. Each is fitted with aggregations and stored as a table."""
