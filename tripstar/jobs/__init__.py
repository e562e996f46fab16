"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

The folder holds parquet tables ``trip_records``, ``trip_batches``, ``location_dim``,
``source_dim`` and ``trip_fact``. Jobs that write do so under a fresh folder below the
session's ``spark.checkpoint.dir`` and return what they read back.
"""
