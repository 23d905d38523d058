"""Structured Streaming building blocks. Each run processes all pending input and stops."""
