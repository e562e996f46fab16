"""Delivered trip lines and the delivery log.

Trip lines are raw text exactly as delivered, keyed by (batch_id, line_no). A retried
delivery repeats whole batches, so each key is kept once; the text of a line is cleaned
only by the missing-value tokens a CSV reader treats as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.schemas import RAW_TRIP_COLUMNS

# Field values a trip file reader treats as missing (besides the empty field).
NULL_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")


def null_token_value(col: Column | str, tokens=NULL_TOKENS) -> Column:
    """NULL when the text is empty or exactly one of ``tokens``; the text unchanged otherwise."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when((col == F.lit("")) | col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


def apply_null_tokens(df: DataFrame, columns=RAW_TRIP_COLUMNS, tokens=NULL_TOKENS) -> DataFrame:
    """Replace missing-value tokens by NULL in the given text columns."""
    return df.withColumns({c: null_token_value(c, tokens) for c in columns if c in df.columns})


def trip_lines(records: DataFrame, batch_ids=None, tokens=NULL_TOKENS, once: bool = True) -> DataFrame:
    """Each (batch_id, line_no) once, with missing-value tokens as NULL; ``tokens=None`` keeps the text.

    With ``once`` off, copies of a line stay, which saves a shuffle where the reader drops them itself.

    ``batch_ids`` keeps only those batches; the filter runs before deduplication so it
    reaches the scan.
    """
    if batch_ids is not None:
        ids = [batch_ids] if isinstance(batch_ids, int) else list(batch_ids)
        records = records.where(F.col("batch_id").isin(ids))
    # Rows sharing a key are copies (retried deliveries), so any one of them will do.
    lines = records.select("batch_id", "line_no", *RAW_TRIP_COLUMNS)
    if once:
        lines = lines.dropDuplicates(["batch_id", "line_no"])
    return lines if tokens is None else apply_null_tokens(lines, tokens=tokens)


def read_trip_lines(spark: SparkSession, path: str, batch_ids=None, tokens=NULL_TOKENS, once: bool = True) -> DataFrame:
    """Read a trip-line table (parquet) as lines; see :func:`trip_lines`."""
    return trip_lines(spark.read.parquet(path), batch_ids, tokens, once)


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """The delivery log: one row per delivery of a batch file (retries included)."""
    return spark.read.parquet(path).select("batch_id", "file_name", "received_at", "attempt")

