"""Table catalogue, readers that keep file order, raw-table ingest and output sinks."""
