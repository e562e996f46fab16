"""Delivered trip files: headed, comma-separated text, every column read as nullable text.

Columns are found by header name, so their order is free and extra columns are ignored.
A line with more or fewer fields than the header fails the read, blank lines are skipped,
and the missing-value tokens read as NULL. ``src_seq`` numbers the data lines in file order.
"""

from __future__ import annotations

import csv as _csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.operators.keys import assign_dense_ids
from tripstar.schemas import RAW_TRIP_COLUMNS
from tripstar.sources.records import NULL_TOKENS, apply_null_tokens

# Options of every trip-file read: quotes escaped by doubling, malformed lines fail the read,
# and every field is tokenized (not only the selected ones) so a wrong field count is seen.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "columnPruning": "false",
}


def raw_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def header_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names from the first non-blank line of the file."""
    first = spark.read.text(path).where(F.length(F.trim("value")) > 0).first()
    if first is None:
        raise ValueError(f"{path}: no header line")
    return next(_csv.reader([first.value]))


def read_trips_csv(
    spark: SparkSession, path: str, columns=RAW_TRIP_COLUMNS, tokens=NULL_TOKENS, multi_line: bool = False
) -> DataFrame:
    """(src_seq, *columns) of one trip file; raises on a missing column or malformed line.

    ``multi_line`` accepts line breaks inside quoted fields; the file is then read by one
    task instead of in splits, so it is off by default.
    """
    header = header_columns(spark, path)
    missing = [c for c in columns if c not in header]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    df = (
        spark.read.schema(raw_schema(header)).options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
        .csv(path)
        .select(*columns, F.col("_metadata.file_block_start").alias("_block"))
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    # Within one file, splits ascend with their start offset and rows ascend within a split.
    numbered = assign_dense_ids(df, ["_block", "_seq"], 0, "src_seq", chunk=1 << 33)
    return apply_null_tokens(numbered.select("src_seq", *columns), columns, tokens)
