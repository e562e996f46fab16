"""Readers of delivered trip lines, trip files and stored star tables."""

from tripstar.sources.records import (
    NULL_TOKENS,
    apply_null_tokens,
    read_deliveries,
    read_trip_lines,
)
from tripstar.sources.star import Star, read_star, table_scan

__all__ = [
    "NULL_TOKENS",
    "Star",
    "apply_null_tokens",
    "read_deliveries",
    "read_star",
    "read_trip_lines",
    "table_scan",
]
