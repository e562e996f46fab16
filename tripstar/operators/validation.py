"""Rules a trip line must pass before its batch may be loaded.

A batch is all or nothing: one broken line rejects it. The rules mirror what the stored
star can hold: both points must parse and fit the 25-character coordinate columns, the
source must be present and fit 255 characters, and the region must fit 100 characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.functions.points import point_parts

COORD_MAX = 25
SOURCE_MAX = 255
REGION_MAX = 100


def _bad_point(lon: Column, lat: Column) -> Column:
    too_long = (F.length(lon) > COORD_MAX) | (F.length(lat) > COORD_MAX)
    return lon.isNull() | lat.isNull() | F.coalesce(too_long, F.lit(False))


def invalid_reasons(df: DataFrame, parsed: bool = False) -> Column:
    """Array of the broken rules of one line ('origin_point', ...); empty when the line is valid.

    With ``parsed`` the coordinate columns of :func:`derive_columns` are used instead of
    parsing the point text again.
    """
    ds, region = F.col("datasource"), F.col("region")
    if parsed:
        origin = (F.col("origin_longitude"), F.col("origin_latitude"))
        destination = (F.col("destin_longitude"), F.col("destin_latitude"))
    else:
        origin, destination = point_parts("origin_coord"), point_parts("destination_coord")
    checks = [
        F.when(_bad_point(*origin), F.lit("origin_point")),
        F.when(_bad_point(*destination), F.lit("destination_point")),
        F.when(ds.isNull(), F.lit("datasource_missing")),
        F.when(F.length(ds) > SOURCE_MAX, F.lit("datasource_length")),
        F.when(F.length(region) > REGION_MAX, F.lit("region_length")),
    ]
    return F.filter(F.array(*checks), lambda r: r.isNotNull())


def invalid_lines(lines: DataFrame) -> DataFrame:
    """(batch_id, line_no, reason) for every broken rule of every line."""
    return (
        lines.select("batch_id", "line_no", F.explode(invalid_reasons(lines)).alias("reason"))
    )
