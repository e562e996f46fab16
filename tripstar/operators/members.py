"""Data-driven dimension members: which names and points of incoming lines are new.

Members are insert-only. A point keeps the region of its first writer: a stored row first,
then, in processing order, the first origin line of a batch, then its first destination
line. New members are numbered in that same order, continuing after the last issued id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.points import key_texts, point_key, point_parts
from tripstar.operators.keys import assign_dense_ids

ROLE_ORIGIN = 0
ROLE_DESTINATION = 1


def endpoint_rows(lines: DataFrame, *keep: str) -> DataFrame:
    """Two rows per line: role 0 with the parsed origin, role 1 with the parsed destination."""
    o_lon, o_lat = point_parts("origin_coord")
    d_lon, d_lat = point_parts("destination_coord")
    pair = F.array(
        F.struct(F.lit(ROLE_ORIGIN).alias("role"), o_lon.alias("longitude"), o_lat.alias("latitude")),
        F.struct(F.lit(ROLE_DESTINATION).alias("role"), d_lon.alias("longitude"), d_lat.alias("latitude")),
    )
    return lines.select(*keep, F.explode(pair).alias("_p")).select(*keep, "_p.role", "_p.longitude", "_p.latitude")


def stored_point_ids(location: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """(longitude, latitude) -> lowest stored id, the member a lookup resolves a pair to.

    ``pairs`` (longitude, latitude), each once, restricts the dimension to the pairs a load needs; the
    small side of this join can be broadcast, so a large dimension is filtered where it is stored
    instead of being shuffled whole.
    """
    located = location.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    if pairs is not None:
        # No semi-join: Spark would apply one to each part of a star that grew by loads, and then take the
        # parts put together for evenly partitioned, which fails.
        located = located.join(pairs, ["longitude", "latitude"])
    return located.groupBy("longitude", "latitude").agg(F.min("id").alias("id"))


def stored_source_ids(source: DataFrame) -> DataFrame:
    """source_name -> lowest stored id."""
    return source.where(F.col("source_name").isNotNull()).groupBy("source_name").agg(F.min("id").alias("id"))


def new_sources(lines: DataFrame, source: DataFrame, order_cols: list[str], base) -> DataFrame:
    """Source names of ``lines`` missing from ``source``, numbered by first appearance.

    ``order_cols`` give the processing order of lines (ending in an integral column).
    """
    first = (
        lines.where(F.col("datasource").isNotNull())
        .groupBy("datasource")
        .agg(F.min(F.struct(*order_cols)).alias("_first"))
    )
    known = source.select(F.col("source_name").alias("datasource"))
    fresh = first.join(known, "datasource", "left_anti").select("datasource", "_first.*")
    return assign_dense_ids(fresh, order_cols, base).select(
        "id", F.col("datasource").alias("source_name"), *order_cols
    )


def first_writers(lines: DataFrame, order_cols: list[str]) -> DataFrame:
    """Per parsed point of ``lines``: the region and order key of its first writer.

    The writer order is ``order_cols`` with the role inserted before the last column, so all
    origins of a batch come before its destinations.
    """
    *lead, last = order_cols
    ends = endpoint_rows(lines, *order_cols, "region").where(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    )
    writer = [*lead, "role", last]
    return (
        ends.groupBy("longitude", "latitude")
        .agg(F.min(F.struct(*writer, "region")).alias("_w"))
        .select("longitude", "latitude", "_w.*")
    )


def points_of_lines(lines: DataFrame, location: DataFrame, order_cols: list[str]) -> DataFrame:
    """Each point of ``lines`` once, with its first writer and the ``id`` it is stored under, NULL if new.

    ``lines`` hold their points as keys (see :func:`point_key`) in ``origin`` and ``destination``.
    """
    *lead, last = order_cols
    pair = F.array(
        F.struct(F.lit(ROLE_ORIGIN).alias("role"), F.col("origin").alias("point")),
        F.struct(F.lit(ROLE_DESTINATION).alias("role"), F.col("destination").alias("point")),
    )
    ends = lines.select(*order_cols, "region", F.explode(pair).alias("_e")).select(*order_cols, "region", "_e.*")
    ends = ends.where(F.col("point").isNotNull())
    writers = ends.groupBy("point").agg(F.min(F.struct(*lead, "role", last, "region")).alias("_w")).select("point", "_w.*")
    # Hashes, shorter than points, tell which stored points may be needed; the last join compares the points. Those of
    # a small load are broadcast, so a large dimension is filtered where it is stored. This is no semi-join, for the
    # reason given in stored_point_ids.
    keyed = location.select(point_key("longitude", "latitude").alias("point"), "id").where("point is not null")
    hashes = ends.select(F.xxhash64("point").alias("hash")).distinct()
    known = keyed.join(hashes, F.xxhash64("point") == F.col("hash")).groupBy("point").agg(F.min("id").alias("id"))
    return writers.join(known, "point", "left")


def new_locations(points: DataFrame, order_cols: list[str], base) -> DataFrame:
    """The new ones of ``points`` (see :func:`points_of_lines`) with their first writer's region, numbered."""
    *lead, last = order_cols
    ids = assign_dense_ids(points.where("id is null").drop("id"), [*lead, "role", last], base)
    longitude, latitude = key_texts("point")
    return ids.select("id", "region", latitude.alias("latitude"), longitude.alias("longitude"), "role", *order_cols)
