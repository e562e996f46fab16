"""Trip time text to a timestamp without time zone.

Only ``yyyy-M-d H:m:s`` text (one or two digits for the parts after the year) that names a
real date and time parses; anything else becomes NULL and the trip is kept. The value is
the wall-clock time as written, so no session time zone or daylight-saving gap moves it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time text: whole string, date and time separated by one blank.
TIMESTAMP_SHAPE = r"^(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)$"


def _parts(col: Column) -> list[Column]:
    # Once the shape matched, the six numbers are the pieces between '-', ' ' and ':'.
    pieces = F.split(col, "[- :]")
    return [F.get(pieces, i).cast("int") for i in range(6)]


def _valid(col: Column, parts: list[Column]) -> Column:
    # make_timestamp rolls second 60 into the next minute; a clock second stops at 59.
    return col.rlike(TIMESTAMP_SHAPE) & (parts[5] <= 59)


def parse_timestamp(col: Column | str) -> Column:
    """timestamp_ntz of valid time text, else NULL."""
    col = F.col(col) if isinstance(col, str) else col
    parts = _parts(col)
    return F.when(_valid(col, parts), F.try_make_timestamp_ntz(*parts))


def parse_timestamp_utc(col: Column | str) -> Column:
    """The instant of valid time text read as UTC wall-clock time, else NULL."""
    col = F.col(col) if isinstance(col, str) else col
    parts = _parts(col)
    return F.when(_valid(col, parts), F.try_make_timestamp(*parts, timezone=F.lit("UTC")))
