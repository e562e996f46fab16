"""Analyses of the delivered lines and the delivery log, before or beside loading."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.timestamps import parse_timestamp, parse_timestamp_utc
from tripstar.operators.members import endpoint_rows


def _points(lines: DataFrame, *keep: str) -> DataFrame:
    return endpoint_rows(lines, *keep).where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())


def region_conflicts(lines: DataFrame, location: DataFrame) -> DataFrame:
    """Per (stored point, reported region) differing from the stored region: endpoint count."""
    reported = _points(lines, "region").groupBy("longitude", "latitude", "region").agg(F.count(F.lit(1)).alias("n"))
    stored = (
        location.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
        .groupBy("longitude", "latitude")
        .agg(F.min(F.struct("id", "region")).alias("_s"))
        .select("longitude", "latitude", F.col("_s.id").alias("location_id"), F.col("_s.region").alias("stored_region"))
    )
    joined = reported.join(stored, ["longitude", "latitude"], "inner").where(
        ~F.col("region").eqNullSafe(F.col("stored_region"))
    )
    return joined.groupBy("location_id", "stored_region", F.col("region").alias("reported_region")).agg(
        F.sum("n").cast("bigint").alias("n_endpoints")
    )


CONTENT = ["region", "origin_coord", "destination_coord", "datetime", "datasource"]


def duplicate_trip_rows(lines: DataFrame) -> DataFrame:
    """Line contents delivered on two or more lines, with counts and the first line having it."""
    per_batch = lines.groupBy(*CONTENT, "batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line")
    )
    return (
        per_batch.groupBy(*CONTENT)
        .agg(
            F.sum("n").cast("bigint").alias("n_lines"),
            F.count(F.lit(1)).cast("bigint").alias("n_batches"),
            F.min(F.struct("batch_id", "first_line")).alias("_f"),
        )
        .where(F.col("n_lines") >= 2)
        .select(*CONTENT, "n_lines", "n_batches", F.col("_f.batch_id").alias("first_batch_id"),
                F.col("_f.first_line").alias("first_line_no"))
    )


def source_first_seen(lines: DataFrame, deliveries: DataFrame, source: DataFrame) -> DataFrame:
    """Per delivered source text: first arrival, its batch, line count and whether it is stored.

    Lines of a batch without a delivery count, but have no arrival.
    """
    per_batch = lines.where(F.col("datasource").isNotNull()).groupBy("datasource", "batch_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    arrivals = deliveries.groupBy("batch_id").agg(F.min("received_at").alias("received_at"))
    stored = source.select(F.col("source_name").alias("datasource")).distinct().withColumn("stored", F.lit(True))
    seen = (
        per_batch.join(arrivals, "batch_id", "left")
        .groupBy("datasource")
        .agg(F.sum("n").cast("bigint").alias("n_lines"), F.min(F.when(F.col("received_at").isNotNull(), F.struct("received_at", "batch_id"))).alias("_f"))
    )
    return seen.join(stored, "datasource", "left").select(
        "datasource",
        F.col("_f.received_at").alias("first_received_at"),
        F.col("_f.batch_id").alias("first_batch_id"),
        "n_lines",
        F.coalesce("stored", F.lit(False)).alias("stored"),
    )


def late_trip_rows(lines: DataFrame, deliveries: DataFrame, lag: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Lines whose start is more than ``lag`` before their batch's first arrival."""
    arrivals = deliveries.groupBy("batch_id").agg(F.min("received_at").alias("arrived_at"))
    lag_us = int(lag / dt.timedelta(microseconds=1))
    timed = lines.select(
        "batch_id", "line_no",
        parse_timestamp("datetime").alias("datetime"),
        parse_timestamp_utc("datetime").alias("_at"),
    ).where(F.col("_at").isNotNull())
    diff = F.unix_micros("arrived_at") - F.unix_micros("_at")
    return (
        timed.join(arrivals, "batch_id", "inner")
        .where(diff > F.lit(lag_us))
        .select("batch_id", "line_no", "datetime", F.floor(diff / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"))
    )


def delivery_status(deliveries: DataFrame) -> DataFrame:
    """Each delivery as 'first', 'retry' (batch_id seen earlier) or 'reload' (file seen under another id)."""
    order = ["received_at", "attempt"]
    by_batch = Window.partitionBy("batch_id").orderBy(*order)
    by_file = Window.partitionBy("file_name").orderBy(*order, "batch_id")
    d = deliveries.withColumn("_nth", F.row_number().over(by_batch)).withColumn(
        "_file_first", F.first("batch_id").over(by_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    )
    kind = (
        F.when(F.col("_nth") > 1, F.lit("retry"))
        .when(F.col("_file_first") != F.col("batch_id"), F.lit("reload"))
        .otherwise(F.lit("first"))
    )
    return d.select(
        "batch_id", "attempt", "received_at", "file_name", kind.alias("kind"),
        F.when(kind == "reload", F.col("_file_first")).alias("earlier_batch_id"),
    )


def approx_distinct_points_per_region(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per reported region: estimated distinct parsed points (HyperLogLog++, relative error ``rsd``)."""
    pts = _points(lines, "region")
    return pts.groupBy("region").agg(
        F.approx_count_distinct(F.concat_ws(" ", "longitude", "latitude"), rsd).cast("double").alias("est_points")
    )


def approx_busiest_points(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Points carrying at least ``share`` of all parsed endpoints, with their endpoint count.

    Counts are aggregated per point with map-side combining, so a hot point costs one row
    per task before the shuffle; the total is a scalar subquery over the same endpoints.
    """
    pts = _points(lines)
    total = pts.agg(F.count(F.lit(1))).scalar()
    counts = pts.groupBy("longitude", "latitude").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= total * F.lit(share)).select(
        "longitude", "latitude", F.col("n").cast("double").alias("est_endpoints")
    )
