"""The calendar dimension: one row per day with date parts, English names and quarter labels.

The span is 2010-01-01 to 2024-12-31, widened to take in the date of every timed trip, so
every fact has its day. Days come from ``sequence`` over the span; no recursion is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.dates import date_part_columns
from tripstar.schemas import TIME_COLUMNS

CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)


def calendar_span(fact: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row (start, end): the default span widened to cover every trip date of ``fact``."""
    d = F.to_date("datetime")
    return fact.agg(F.least(F.lit(start), F.min(d)).alias("start"), F.greatest(F.lit(end), F.max(d)).alias("end"))


def date_series(span: DataFrame) -> DataFrame:
    """(pos, full_date): one row per day of the span, both ends included; pos from 1."""
    days = span.select("start", F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    return days.select((F.datediff("full_date", "start") + 1).cast("bigint").alias("pos"), "full_date")


def calendar_rows(series: DataFrame) -> DataFrame:
    """The ten derived calendar columns per date of ``series`` (full_date, pos)."""
    return series.select("pos", "full_date", *[c.alias(n) for n, c in date_part_columns("full_date").items()])


def build_dim_time(span: DataFrame) -> DataFrame:
    """The calendar dimension over ``span``: time_id is the day's position in the span."""
    rows = calendar_rows(date_series(span))
    return rows.select(
        F.col("pos").alias("time_id"),
        *[c for c in TIME_COLUMNS if c not in ("time_id", "fiscal_year", "fiscal_quarter")],
        F.lit(None).cast("int").alias("fiscal_year"),
        F.lit(None).cast("int").alias("fiscal_quarter"),
    )


def append_rows(target: DataFrame, series: DataFrame) -> DataFrame:
    """Calendar rows for the dates of ``series``, numbered after the target's largest time_id.

    Only the ten derived columns are supplied; the others become NULL, and the result is
    laid out in the target's column order, as an INSERT with a column list does.
    """
    last = target.agg(F.coalesce(F.max("time_id"), F.lit(0)).cast("bigint")).scalar()
    rows = calendar_rows(series).withColumn("time_id", (last + F.col("pos")).cast("bigint"))
    supplied = set(rows.columns) - {"pos"}
    cols = [
        F.col(f.name).cast(f.dataType) if f.name in supplied else F.lit(None).cast(f.dataType).alias(f.name)
        for f in target.schema.fields
    ]
    return rows.select(*cols)


def insert_rows(target: DataFrame, span: DataFrame) -> DataFrame:
    """New calendar rows for every day of ``span``."""
    return append_rows(target, date_series(span))


def missing_rows(target: DataFrame, fact: DataFrame) -> DataFrame:
    """New calendar rows that close the gaps between the days of ``target`` and the dates of ``fact``."""
    d = F.to_date("datetime")
    ends = target.agg(F.min("full_date").alias("start"), F.max("full_date").alias("end")).unionAll(
        fact.agg(F.min(d), F.max(d))
    )
    days = date_series(ends.agg(F.min("start").alias("start"), F.max("end").alias("end")))
    # One row per missing day, so the window stays small however many trips there are.
    new = days.join(target.select("full_date"), "full_date", "left_anti")
    return append_rows(target, new.withColumn("pos", F.row_number().over(Window.orderBy("full_date"))))
