"""Spread documents over shards of nearly equal bytes, keeping equal texts together.

Groups of equal texts are placed by the longest-processing-time rule: largest first, each on
the least loaded shard. Only groups that are a visible share of the corpus are placed one by
one; the many light ones are placed as hash bundles. So the heap works on a bounded number of
items, and no shard is off by more than about one bundle.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.common import stored


def longest_first(items: Iterable[tuple[int, tuple]], shards: int) -> dict[tuple, int]:
    """Give each ``(size, name)``, by falling size, to the least loaded shard; ties to the lowest."""
    heap = [(0, s) for s in range(shards)]
    placed = {}
    for size, name in sorted(items, key=lambda x: (-x[0], x[1])):
        load, shard = heap[0]
        placed[name] = shard
        heapq.heapreplace(heap, (load + size, shard))
    return placed


def shard_documents(docs: DataFrame, shards: int = 8, bundles: int = 4096, slot_chunks: int = 256) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one, so a missing text weighs as much as an empty
    one and shares its group. ``slot`` numbers the rows of a shard from 0 without gaps. Repeated
    rows each get a slot; an empty table gives an empty one; other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slot_chunks)).alias("chunk"),
    ), "shard-sizes")
    groups = stored(slim.groupBy("text_key").agg(F.sum("size").alias("size")), "shard-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0

    # At most `bundles` groups can reach this share of the total.
    heavy = F.col("size") >= F.lit(total / bundles)
    bundle = F.pmod(F.col("text_key"), F.lit(bundles))
    items = (
        groups.select(heavy.alias("alone"), F.when(heavy, F.col("text_key")).otherwise(bundle).alias("item"), "size")
        .groupBy("alone", "item").agg(F.sum("size").alias("size")).collect()
    )
    placed = longest_first(((r.size, (r.alone, r.item)) for r in items), shards)

    def table(alone: bool, key: str, value: str) -> DataFrame:
        rows = [(item, shard) for (own, item), shard in placed.items() if own is alone]
        return F.broadcast(spark.createDataFrame(rows, f"{key} bigint, {value} int"))

    sharded = (
        slim.withColumn("bundle", bundle)
        .join(table(True, "text_key", "own_shard"), "text_key", "left")
        .join(table(False, "bundle", "bundle_shard"), "bundle", "left")
        .withColumn("shard", F.coalesce("own_shard", "bundle_shard"))
    )
    in_chunk = Window.partitionBy("shard", "chunk").orderBy("doc_id")
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        sharded.groupBy("shard", "chunk").agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    )
    return (
        sharded.withColumn("nth", F.row_number().over(in_chunk) - 1)
        .join(F.broadcast(firsts), ["shard", "chunk"])  # shards * slot_chunks rows
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("nth")).alias("slot"))
    )
