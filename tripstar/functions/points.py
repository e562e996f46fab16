"""WKT point text to longitude and latitude text.

A location is identified by its coordinate text, so the parts are never cast to numbers:
``1.5`` and ``1.50`` are different points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The point shape trip files use: case-sensitive, unanchored, longitude first.
POINT_PATTERN = r"POINT \(([-\d.]+) ([-\d.]+)\)"

# Raw coordinate column -> (longitude column, latitude column) of the parsed batch.
COORD_MAPPING = {
    "origin_coord": ("origin_longitude", "origin_latitude"),
    "destination_coord": ("destin_longitude", "destin_latitude"),
}


def _group(col: Column, index: int) -> Column:
    # regexp_extract gives '' when nothing matches; both groups are non-empty on a match.
    return F.nullif(F.regexp_extract(col, POINT_PATTERN, index), F.lit(""))


def point_parts(col: Column | str) -> tuple[Column, Column]:
    """(longitude, latitude) text of the first point match in ``col``; NULL when none."""
    col = F.col(col) if isinstance(col, str) else col
    return _group(col, 1), _group(col, 2)


def point_key(longitude: Column | str, latitude: Column | str) -> Column:
    """Both texts of a point as one short binary value, two characters a byte; NULL for texts no trip line can hold.

    Equal keys mean equal texts. :func:`key_texts` gives the texts back.
    """
    text = F.concat_ws(" ", longitude, latitude)
    # The leading F marks where the text begins, as a digit is put before texts of odd length.
    return F.when(text.rlike(r"^[-\d.]+ [-\d.]+$"), F.unhex(F.concat(F.lit("F"), F.translate(text, ".- ", "ABC"))))


def key_texts(key: Column | str) -> tuple[Column, Column]:
    """(longitude, latitude) text of a :func:`point_key`."""
    text = F.translate(F.substring_index(F.hex(key), "F", -1), "ABC", ".- ")
    return F.substring_index(text, " ", 1), F.substring_index(text, " ", -1)


def derive_columns(df: DataFrame, mapping: dict | None = None) -> DataFrame:
    """Add a longitude and a latitude text column for every entry of ``mapping``."""
    mapping = COORD_MAPPING if mapping is None else mapping
    new_cols = {}
    for source, (lon_name, lat_name) in mapping.items():
        lon, lat = point_parts(source)
        new_cols[lon_name] = lon
        new_cols[lat_name] = lat
    return df.withColumns(new_cols)
