"""Calendar jobs: the day series, the calendar table, and date attributes of stored trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions import dates as Fd
from tripstar.jobs.common import given_star
from tripstar.plans import calendar as C
from tripstar.schemas import DIM_TIME
from tripstar.session import new_scratch_dir

SPAN_SQL = """
(SELECT least(DATE '2010-01-01', min(CAST(datetime AS DATE))) AS s,
        greatest(DATE '2024-12-31', max(CAST(datetime AS DATE))) AS e FROM trip_fact)
"""

DATE_SERIES_SQL = f"""
SELECT CAST(date_diff('day', s, CAST(d AS DATE)) AS BIGINT) + 1 AS pos, CAST(d AS DATE) AS full_date
FROM {SPAN_SQL} span, generate_series(s, e, INTERVAL 1 DAY) g(d)
"""

BUILD_DIM_TIME_SQL = f"""
SELECT pos AS time_id, full_date, CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month,
       CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(weekofyear(full_date) AS INTEGER) AS week_of_year, CAST(dayofweek(full_date) AS INTEGER) AS day_of_week,
       rpad(dayname(full_date), 9, ' ') AS day_name, rpad(monthname(full_date), 9, ' ') AS month_name,
       'Q' || quarter(full_date) AS quarter_name, CAST(NULL AS INTEGER) AS fiscal_year,
       CAST(NULL AS INTEGER) AS fiscal_quarter
FROM ({DATE_SERIES_SQL})
"""

INSERT_SELECT_SQL = BUILD_DIM_TIME_SQL

TRIPS_PER_DAY_SQL = f"""
SELECT c.time_id, c.full_date, c.day_name, c.month_name, count(*) AS n_trips
FROM trip_fact f JOIN ({BUILD_DIM_TIME_SQL}) c ON c.full_date = CAST(f.datetime AS DATE)
GROUP BY 1, 2, 3, 4
"""

_DISTINCT_FACTS = "(SELECT DISTINCT id, datetime FROM trip_fact)"

CAST_TO_DATE_SQL = f"SELECT id AS fact_id, CAST(datetime AS DATE) AS trip_date FROM {_DISTINCT_FACTS}"
DATE_ADD_INTERVAL_SQL = (
    f"SELECT id AS fact_id, CAST(CAST(datetime AS DATE) + INTERVAL 1 DAY AS DATE) AS next_day FROM {_DISTINCT_FACTS}"
)
DATE_PARTS_SQL = f"""
SELECT id AS fact_id, CAST(day(datetime) AS INTEGER) AS day, CAST(month(datetime) AS INTEGER) AS month,
       CAST(year(datetime) AS INTEGER) AS year, CAST(quarter(datetime) AS INTEGER) AS quarter FROM {_DISTINCT_FACTS}
"""
ISO_WEEK_SQL = f"SELECT id AS fact_id, CAST(weekofyear(datetime) AS INTEGER) AS week_of_year FROM {_DISTINCT_FACTS}"
DAY_OF_WEEK_SQL = f"SELECT id AS fact_id, CAST(dayofweek(datetime) AS INTEGER) AS day_of_week FROM {_DISTINCT_FACTS}"
DAY_NAME_SQL = f"SELECT id AS fact_id, rpad(dayname(datetime), 9, ' ') AS day_name FROM {_DISTINCT_FACTS}"
MONTH_NAME_SQL = f"SELECT id AS fact_id, rpad(monthname(datetime), 9, ' ') AS month_name FROM {_DISTINCT_FACTS}"
CASE_WHEN_SQL = f"""
SELECT id AS fact_id, CAST(quarter(datetime) AS INTEGER) AS quarter,
       CASE quarter(datetime) WHEN 1 THEN 'Q1' WHEN 2 THEN 'Q2' WHEN 3 THEN 'Q3' WHEN 4 THEN 'Q4' END AS quarter_name
FROM {_DISTINCT_FACTS}
"""
FILTER_DATE_BOUND_SQL = "SELECT * FROM trip_fact WHERE CAST(datetime AS DATE) <= DATE '2024-12-31'"


def _span(spark: SparkSession, folder: str) -> DataFrame:
    return C.calendar_span(given_star(spark, folder).fact)


def date_series(spark: SparkSession, folder: str) -> DataFrame:
    """One row per day of the calendar span."""
    return C.date_series(_span(spark, folder))


def build_dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Write the calendar table (replacing an earlier one) and return it as read back."""
    path = new_scratch_dir(spark, "dim_time")
    C.build_dim_time(_span(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def insert_select(spark: SparkSession, folder: str) -> DataFrame:
    """Append the calendar rows of the span to an (empty) calendar table; return the table."""
    path = new_scratch_dir(spark, "dim_time")
    spark.createDataFrame([], DIM_TIME).write.mode("overwrite").parquet(path)
    target = spark.read.schema(DIM_TIME).parquet(path)
    C.insert_rows(target, _span(spark, folder)).write.mode("append").parquet(path)
    return spark.read.schema(DIM_TIME).parquet(path)


def trips_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per calendar day, with the day's calendar id and names."""
    fact = given_star(spark, folder).fact
    cal = C.build_dim_time(C.calendar_span(fact))
    per_day = fact.where(F.col("datetime").isNotNull()).groupBy(F.to_date("datetime").alias("full_date")).agg(
        F.count(F.lit(1)).alias("n_trips")
    )
    return cal.join(per_day, "full_date", "inner").select("time_id", "full_date", "day_name", "month_name", "n_trips")


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    # A fact stored twice is an identical copy, so one row per id.
    fact = given_star(spark, folder).fact.select(F.col("id").alias("fact_id"), "datetime")
    return fact.dropDuplicates(["fact_id"]).withColumn("_d", F.to_date("datetime"))


def cast_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar date of each trip."""
    return _facts(spark, folder).select("fact_id", F.col("_d").alias("trip_date"))


def date_add_interval(spark: SparkSession, folder: str) -> DataFrame:
    """The day after each trip's date."""
    return _facts(spark, folder).select("fact_id", F.date_add("_d", 1).alias("next_day"))


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Day, month, year and quarter of each trip's date."""
    return _facts(spark, folder).select(
        "fact_id", F.dayofmonth("_d").alias("day"), F.month("_d").alias("month"), F.year("_d").alias("year"),
        F.quarter("_d").alias("quarter"),
    )


def iso_week(spark: SparkSession, folder: str) -> DataFrame:
    """ISO-8601 week of each trip's date."""
    return _facts(spark, folder).select("fact_id", Fd.iso_week("_d").alias("week_of_year"))


def day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday number of each trip, Sunday 0."""
    return _facts(spark, folder).select("fact_id", Fd.day_of_week("_d").alias("day_of_week"))


def day_name(spark: SparkSession, folder: str) -> DataFrame:
    """Padded English weekday name of each trip."""
    return _facts(spark, folder).select("fact_id", Fd.day_name("_d").alias("day_name"))


def month_name(spark: SparkSession, folder: str) -> DataFrame:
    """Padded English month name of each trip."""
    return _facts(spark, folder).select("fact_id", Fd.month_name("_d").alias("month_name"))


def case_when(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter number and label of each trip."""
    return _facts(spark, folder).select("fact_id", F.quarter("_d").alias("quarter"), Fd.quarter_name("_d").alias("quarter_name"))


def filter_date_bound(spark: SparkSession, folder: str, end: dt.date = C.CALENDAR_END) -> DataFrame:
    """Trips dated on or before ``end``."""
    return given_star(spark, folder).fact.where(F.to_date("datetime") <= F.lit(end))
