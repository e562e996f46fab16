"""The stored star: location and source dimensions and the trip fact table.

A star lives in a folder with one parquet table per member; the names default to the ones
a loader writes (``dim_location``, ``dim_datasource``, ``fact_trips``) and can be mapped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from tripstar.schemas import FACT_COLUMNS, LOCATION_COLUMNS, SOURCE_COLUMNS

DEFAULT_TABLE_NAMES = {
    "location": "dim_location",
    "source": "dim_datasource",
    "fact": "fact_trips",
}


@dataclass
class Star:
    """The three star tables as DataFrames, in their declared column order."""

    location: DataFrame
    source: DataFrame
    fact: DataFrame


def conform(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns)


def read_star(spark: SparkSession, folder: str, names: dict | None = None, partial: bool = False) -> Star:
    """Read the star stored under ``folder``; ``names`` maps location/source/fact to table names.

    With ``partial``, tables that are not there are None instead of an error.
    """
    names = {**DEFAULT_TABLE_NAMES, **(names or {})}

    def table(member: str, columns: list[str]) -> DataFrame | None:
        try:
            return conform(spark.read.parquet(f"{folder}/{names[member]}.parquet"), columns)
        except AnalysisException as error:
            if not partial or error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    return Star(
        location=table("location", LOCATION_COLUMNS), source=table("source", SOURCE_COLUMNS), fact=table("fact", FACT_COLUMNS)
    )


def table_scan(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a stored table whole or restricted to ``columns`` in the listed order."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df
