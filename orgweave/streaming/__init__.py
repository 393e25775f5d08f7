"""Structured Streaming jobs.

Each job incrementally processes the files that have arrived since its last run against the same output folder,
then returns its table. Rerun a job to pick up new files or to resume after an interruption. No job uses a
watermark, since late-arriving rows must not be dropped.
"""
