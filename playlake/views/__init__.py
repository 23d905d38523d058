"""Batch queries that clean, join and version the source tables."""
