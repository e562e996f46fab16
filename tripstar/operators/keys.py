"""Dense surrogate keys in a given row order, without funnelling rows through one task.

A global ``row_number()`` over an unpartitioned window runs in a single partition. Instead
the ordering is cut into consecutive chunks: each chunk is numbered by its own window, the
chunk sizes (one small row per chunk) are turned into running offsets, and the two are added.
Offsets run over spans of chunks first and then within each span, so that a long history of
chunks is no burden for one task either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_CHUNK = 1 << 20
SPAN = 1 << 12


def span_of(df: DataFrame, column: str) -> Column:
    """Coarser values in the order of ``column``: days of a time, runs of ``SPAN`` whole numbers.

    Days of an instant are those of UTC, as local dates can repeat when clocks are set back.
    Values of other types all lie in one span.
    """
    kind = df.schema[column].dataType
    if isinstance(kind, T.TimestampType):
        return F.floor(F.unix_seconds(F.col(column)) / 86_400)
    if isinstance(kind, T.TimestampNTZType):
        return F.to_date(column)
    if isinstance(kind, T.IntegralType):
        return F.floor(F.col(column) / F.lit(SPAN))
    return F.lit(0)


def running_offsets(sizes: DataFrame, n: str, order_cols: list[str], partition_cols: list[str] | tuple = ()) -> DataFrame:
    """``sizes`` with ``_offset``: the sum of ``n`` over all rows before, per ``partition_cols``."""
    partition_cols = list(partition_cols)
    spanned = sizes.withColumn("_span", span_of(sizes, order_cols[0]))

    def before(column: str, partitions: list[str], order: list[str]) -> Column:
        window = Window.partitionBy(*partitions).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    within = spanned.withColumn("_offset", before(n, [*partition_cols, "_span"], order_cols))
    spans = spanned.groupBy(*partition_cols, "_span").agg(F.sum(n).alias("_in_span"))
    spans = spans.withColumn("_earlier", before("_in_span", partition_cols, ["_span"]))
    same = [within[c].eqNullSafe(spans[c]) for c in [*partition_cols, "_span"]]
    return within.join(spans, same).select(
        *[within[c] for c in sizes.columns], (within["_offset"] + spans["_earlier"]).alias("_offset")
    )


def assign_dense_ids(
    df: DataFrame,
    order_cols: list[str],
    base=0,
    id_col: str = "id",
    partition_cols: list[str] | tuple = (),
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Add ``id_col`` = base + 1, 2, ... following ``order_cols`` (restarting per ``partition_cols``).

    The last ordering column must be integral; rows within a chunk of ``chunk`` consecutive
    values of it (and equal leading columns) are numbered together. The ordering must be
    unique per row, otherwise ties get an arbitrary order.
    """
    *lead, last = order_cols
    partition_cols = list(partition_cols)
    leading = partition_cols + [c for c in lead if c not in partition_cols]
    # One column that is never NULL itself and equal where its fields are, NULLs included: numbering and the
    # join with the offsets then share one shuffle.
    bucket = F.struct(*leading, F.floor(F.col(last) / F.lit(chunk)).cast("bigint").alias("_chunk")).alias("_bucket")
    keyed = df.select(bucket, *[c for c in df.columns if c not in leading])

    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n")).select("_bucket", "_bucket.*", "_n")
    order = [c for c in leading if c not in partition_cols] + ["_chunk"]
    offsets = running_offsets(sizes, "_n", order, partition_cols).select("_bucket", "_offset")

    ranked = keyed.withColumn("_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(last)))
    base_col = base if not isinstance(base, (int, float)) else F.lit(int(base))
    return ranked.join(offsets, "_bucket").select(
        *[F.col(f"_bucket.{c}").alias(c) if c in leading else F.col(c) for c in df.columns],
        (base_col + F.col("_offset") + F.col("_rn")).cast("bigint").alias(id_col),
    )
