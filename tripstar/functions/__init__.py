"""Scalar column functions: WKT point text, trip time text and calendar attributes."""

from tripstar.functions.dates import (
    day_name,
    day_of_week,
    iso_week,
    month_name,
    quarter_name,
)
from tripstar.functions.points import COORD_MAPPING, POINT_PATTERN, derive_columns, point_parts
from tripstar.functions.timestamps import TIMESTAMP_SHAPE, parse_timestamp, parse_timestamp_utc

__all__ = [
    "COORD_MAPPING",
    "POINT_PATTERN",
    "TIMESTAMP_SHAPE",
    "day_name",
    "day_of_week",
    "derive_columns",
    "iso_week",
    "month_name",
    "parse_timestamp",
    "parse_timestamp_utc",
    "point_parts",
    "quarter_name",
]
