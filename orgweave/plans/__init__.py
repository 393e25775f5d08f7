"""Runnable batch jobs.

Each job takes a SparkSession and an input directory, and returns a DataFrame. Jobs that write tables also accept
an `output_dir`, which defaults to a scratch directory that exists for the lifetime of the application.
"""
