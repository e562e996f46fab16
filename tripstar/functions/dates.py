"""Calendar attributes of a date, as the calendar dimension stores them.

Weekdays count from Sunday = 0, weeks follow ISO-8601 while the year stays the calendar
year, and names are full English words padded with blanks to nine characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_WIDTH = 9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(date: Column | str) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return F.dayofweek(_col(date)) - 1


def iso_week(date: Column | str) -> Column:
    """ISO-8601 week number, 1 to 53."""
    return F.weekofyear(_col(date))


def day_name(date: Column | str) -> Column:
    """'Monday   ' ... 'Sunday   ': English weekday name padded to nine characters."""
    return F.rpad(F.date_format(_col(date), "EEEE"), NAME_WIDTH, " ")


def month_name(date: Column | str) -> Column:
    """'January  ' ... 'December ': English month name padded to nine characters."""
    return F.rpad(F.date_format(_col(date), "MMMM"), NAME_WIDTH, " ")


def quarter_name(date: Column | str) -> Column:
    """'Q1' to 'Q4' from the calendar quarter; NULL for a NULL date."""
    q = F.quarter(_col(date))
    return (
        F.when(q == 1, F.lit("Q1"))
        .when(q == 2, F.lit("Q2"))
        .when(q == 3, F.lit("Q3"))
        .when(q == 4, F.lit("Q4"))
    )


def date_part_columns(date: Column | str) -> dict[str, Column]:
    """The calendar columns derived from one date, keyed by their stored names."""
    d = _col(date)
    return {
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "year": F.year(d),
        "quarter": F.quarter(d),
        "week_of_year": iso_week(d),
        "day_of_week": day_of_week(d),
        "day_name": day_name(d),
        "month_name": month_name(d),
        "quarter_name": quarter_name(d),
    }
