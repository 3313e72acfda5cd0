"""Batch jobs.

Every job is a function `(spark, data_dir, lake_dir=None)` that returns a DataFrame. The input
tables at `<data_dir>/<name>.parquet` are read-only. Output is written to `lake_dir`, or to a new
scratch directory by default, and is visible to later jobs that use the same `lake_dir`.
"""
