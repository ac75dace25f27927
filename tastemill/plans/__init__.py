"""Batch jobs: each reads its input, composes operators and publishes tables."""
