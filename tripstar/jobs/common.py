"""Shared inputs of the jobs: the stored star, delivered lines and deliveries of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.session import new_scratch_dir
from tripstar.sources.records import read_deliveries, read_trip_lines
from tripstar.sources.star import Star, read_star
from tripstar.sources.warehouse import Warehouse

GIVEN_NAMES = {"location": "location_dim", "source": "source_dim", "fact": "trip_fact"}


def given_star(spark: SparkSession, folder: str) -> Star:
    """The stored star of ``folder`` (location_dim, source_dim, trip_fact)."""
    return read_star(spark, folder, GIVEN_NAMES)


def lines(spark: SparkSession, folder: str, batch_ids=None) -> DataFrame:
    """Delivered trip lines of ``folder``, each (batch_id, line_no) once, tokens as NULL."""
    return read_trip_lines(spark, f"{folder}/trip_records.parquet", batch_ids)


def lines_to_load(spark: SparkSession, folder: str, batch_ids=None) -> DataFrame:
    """As ``lines``, but with copies: a load drops them itself."""
    return read_trip_lines(spark, f"{folder}/trip_records.parquet", batch_ids, once=False)


def delivered_lines(spark: SparkSession, folder: str, batch_ids=None) -> DataFrame:
    """Trip lines of ``folder`` with their text exactly as delivered, each (batch_id, line_no) once."""
    return read_trip_lines(spark, f"{folder}/trip_records.parquet", batch_ids, tokens=None)


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_deliveries(spark, f"{folder}/trip_batches.parquet")


def first_batch(spark: SparkSession, folder: str) -> int:
    """The batch_id of the earliest delivery: the default batch of single-batch jobs."""
    row = deliveries(spark, folder).orderBy("received_at", "batch_id").select("batch_id").first()
    return int(row.batch_id)


def batch_delivery(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """The first delivery of one batch, as the loader's delivery input."""
    d = deliveries(spark, folder).where(F.col("batch_id") == batch_id)
    return d.orderBy("received_at", "attempt").limit(1)


def warehouse_over(spark: SparkSession, folder: str, name: str) -> Warehouse:
    """A fresh writable star whose base is the stored star of ``folder``."""
    return Warehouse(spark, new_scratch_dir(spark, name), given_star(spark, folder)).create()


def empty_warehouse(spark: SparkSession, name: str) -> Warehouse:
    """A fresh writable star with empty, typed tables."""
    return Warehouse(spark, new_scratch_dir(spark, name)).create(empty_tables=True)
