"""Audit queries that profile the source tables and measure data loss in each layer."""
