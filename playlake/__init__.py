"""Incremental bronze, silver and gold tables for a music streaming service, on plain Apache Spark."""

__version__ = "0.1.0"
