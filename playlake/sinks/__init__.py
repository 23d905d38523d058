"""Data sinks: Parquet catalog tables that are published as full snapshots or upserted by key."""
