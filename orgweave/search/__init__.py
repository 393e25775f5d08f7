"""Batch full-text search over establishment names."""
