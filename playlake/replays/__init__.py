"""Queries that replay archived deliveries through the incremental jobs, one per run, and return the results."""
