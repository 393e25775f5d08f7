"""Merge business, association and address registries into one searchable table with Spark."""

__version__ = "0.1.0"
