"""Data sources: databases, Parquet folders and archives of past deliveries."""
