"""Steps of loading one batch, exposed one by one over its lines and the stored star.

Each function takes the cleaned lines of a batch (``batch_id``, ``line_no`` and the five raw
columns) and, where needed, the stored star; the loader composes the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.points import derive_columns, point_parts
from tripstar.functions.timestamps import parse_timestamp
from tripstar.operators.keys import assign_dense_ids
from tripstar.operators.members import (
    endpoint_rows,
    first_writers,
    stored_point_ids,
    stored_source_ids,
)
from tripstar.operators.validation import invalid_lines
from tripstar.sources.star import Star


def parsed_lines(lines: DataFrame) -> DataFrame:
    """The parsed batch: raw columns, four coordinate text columns and the parsed time."""
    return derive_columns(lines).withColumn("datetime", parse_timestamp("datetime"))


def extract_points(lines: DataFrame) -> DataFrame:
    return derive_columns(lines).select(
        "batch_id", "line_no", "origin_longitude", "origin_latitude", "destin_longitude", "destin_latitude"
    )


def parse_timestamps(lines: DataFrame) -> DataFrame:
    return lines.select(
        "batch_id", "line_no", F.col("datetime").alias("datetime_text"), parse_timestamp("datetime").alias("datetime")
    )


def derive_batch(lines: DataFrame) -> DataFrame:
    return parsed_lines(lines).select(
        "batch_id", "line_no", "region", "origin_coord", "destination_coord", "datetime", "datasource",
        "origin_longitude", "origin_latitude", "destin_longitude", "destin_latitude",
    )


def validate_batch(lines: DataFrame) -> DataFrame:
    """(batch_id, line_no, reason) of every broken rule; an empty result lets the batch load."""
    return invalid_lines(lines)


def distinct_datasources(lines: DataFrame) -> DataFrame:
    """Distinct source texts (NULL one value) in order of first appearance."""
    first = lines.groupBy("datasource").agg(F.min("line_no").alias("first_line"))
    return assign_dense_ids(first, ["first_line"], 0, "seen_order").select("seen_order", "datasource", "first_line")


def distinct_points(lines: DataFrame) -> DataFrame:
    """Distinct (role, longitude, latitude, region) with the first line having it."""
    ends = endpoint_rows(lines, "line_no", "region").withColumn(
        "role", F.when(F.col("role") == 0, F.lit("origin")).otherwise(F.lit("destination"))
    )
    return ends.groupBy("role", "longitude", "latitude", "region").agg(F.min("line_no").alias("first_line"))


def union_endpoints(lines: DataFrame) -> DataFrame:
    """Two rows per line (role 0 origin, role 1 destination), duplicates kept."""
    return endpoint_rows(lines, "line_no", "region").select(
        "line_no", F.col("role").cast("int").alias("role"), "longitude", "latitude", "region"
    )


def first_region_per_point(lines: DataFrame, location: DataFrame) -> DataFrame:
    """The region each parsed point keeps: stored (lowest id), else first origin, else first destination."""
    writers = first_writers(lines, ["line_no"])
    stored = (
        location.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
        .groupBy("longitude", "latitude")
        .agg(F.min(F.struct("id", "region")).alias("_s"))
    )
    joined = writers.join(stored, ["longitude", "latitude"], "left")
    return joined.select(
        "longitude",
        "latitude",
        F.when(F.col("_s").isNotNull(), F.col("_s.region")).otherwise(F.col("region")).alias("region"),
        F.when(F.col("_s").isNotNull(), F.lit("stored"))
        .when(F.col("role") == 0, F.lit("origin"))
        .otherwise(F.lit("destination"))
        .alias("winner"),
    )


def anti_join_new_members(lines: DataFrame, star: Star) -> DataFrame:
    """Points and source names of the batch that no stored member holds."""
    pts = (
        endpoint_rows(lines)
        .where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
        .select("longitude", "latitude")
        .distinct()
        .join(star.location.select("longitude", "latitude"), ["longitude", "latitude"], "left_anti")
        .select(F.lit("location").alias("kind"), F.col("longitude").alias("key_1"), F.col("latitude").alias("key_2"))
    )
    names = (
        lines.where(F.col("datasource").isNotNull())
        .select("datasource")
        .distinct()
        .join(star.source.select(F.col("source_name").alias("datasource")), "datasource", "left_anti")
        .select(F.lit("source").alias("kind"), F.col("datasource").alias("key_1"), F.lit(None).cast("string").alias("key_2"))
    )
    return pts.unionByName(names)


def surrogate_keys(lines: DataFrame, last_id) -> DataFrame:
    """line_no and id = last_id + rank of the line."""
    return assign_dense_ids(lines.select("line_no"), ["line_no"], last_id).select("line_no", "id")


def lookup_origin_key(lines: DataFrame, location: DataFrame) -> DataFrame:
    lon, lat = point_parts("origin_coord")
    keys = stored_point_ids(location).select(
        F.col("longitude").alias("origin_longitude"), F.col("latitude").alias("origin_latitude"),
        F.col("id").alias("location_orig_id"),
    )
    return (
        lines.select("line_no", lon.alias("origin_longitude"), lat.alias("origin_latitude"))
        .join(keys, ["origin_longitude", "origin_latitude"], "left")
        .select("line_no", "origin_longitude", "origin_latitude", "location_orig_id")
    )


def lookup_destination_key(lines: DataFrame, location: DataFrame) -> DataFrame:
    lon, lat = point_parts("destination_coord")
    keys = stored_point_ids(location).select(
        F.col("longitude").alias("destin_longitude"), F.col("latitude").alias("destin_latitude"),
        F.col("id").alias("location_dest_id"),
    )
    return (
        lines.select("line_no", lon.alias("destin_longitude"), lat.alias("destin_latitude"))
        .join(keys, ["destin_longitude", "destin_latitude"], "left")
        .select("line_no", "destin_longitude", "destin_latitude", "location_dest_id")
    )


def lookup_datasource_key(lines: DataFrame, source: DataFrame) -> DataFrame:
    keys = stored_source_ids(source).select(F.col("source_name").alias("datasource"), F.col("id").alias("datasource_id"))
    return lines.select("line_no", "datasource").join(keys, "datasource", "left").select(
        "line_no", "datasource", "datasource_id"
    )


def union_all(lines: DataFrame, location: DataFrame) -> DataFrame:
    """Stored points, then the batch's origins, then its destinations, duplicates kept."""
    stored = location.select("longitude", "latitude", "region", F.lit("stored").alias("origin"), F.col("id").alias("seq"))
    ends = endpoint_rows(lines, "line_no", "region").select(
        "longitude",
        "latitude",
        "region",
        F.when(F.col("role") == 0, F.lit("origin")).otherwise(F.lit("destination")).alias("origin"),
        F.col("line_no").alias("seq"),
    )
    return stored.unionByName(ends)
