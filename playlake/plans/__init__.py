"""Scheduled jobs: one per layer, plus the pipelines that run the layers in sequence."""
