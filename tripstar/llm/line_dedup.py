"""Remove lines that many documents share, keeping each in one document.

Distinct frequent lines are indexed by sharded minimal perfect hashes: a few bits per line
lead to its place in plain arrays of fingerprints, document counts and last holders. While
the arrays are small enough to send out, documents probe them where they lie and no line is
shuffled for the lookup. Beyond that size the lines are joined with the frequent ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripstar.llm.common import map_rows, stored

BLANKS = " \t\n\v\f\r"
SHARD_SCHEMA = "shard bigint, sizes binary, bits binary, fingerprints binary, counts binary, last binary"


def line_key(line: str, min_chars: int) -> int | None:
    """64-bit hash of a line without outer blanks and with A-Z lowered; None for a short line."""
    line = line.strip(BLANKS)
    if len(line) < min_chars:
        return None
    return xxhash.xxh3_64_intdigest(line.encode().lower())


class PerfectHash:
    """Numbers ``n`` distinct 64-bit keys from 0 to n - 1 in about four bits per key.

    Level by level, keys that hash to a bit of their own set it and the others move on. A key's
    number is the count of set bits before its own.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys ^ np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0x94D049BB133111EB)
        return ((mixed >> np.uint64(29)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, words = [], []
        while keys.size:
            size = -(-2 * keys.size // 64) * 64
            slots = cls._slots(keys, len(sizes), size)
            alone = np.bincount(slots, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[~alone[slots]]
        return cls(np.array(sizes, np.int64), np.concatenate([*words, np.zeros(0, "<u8")]))

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of ``keys``; any number or -1 for a key that was not indexed."""
        out, at = np.full(keys.size, -1, np.int64), np.arange(keys.size)
        for level, size in enumerate(self.sizes.tolist()):
            slots = self.starts[level] + self._slots(keys[at], level, size)
            word, bit = slots >> 6, (slots & 63).astype(np.uint64)
            hit = (self.bits[word] >> bit & np.uint64(1)).astype(bool)
            below = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            out[at[hit]] = (self.before[word] + np.bitwise_count(below))[hit]
            at = at[~hit]
        return out


class LineIndex:
    """Arrays over the frequent lines of all shards, probed by line hash."""

    def __init__(self, rows: list):
        self.shards = {
            r.shard: (
                PerfectHash(np.frombuffer(r.sizes, np.int64), np.frombuffer(r.bits, "<u8")),
                *(np.frombuffer(x, t) for x, t in ((r.fingerprints, "<u8"), (r.counts, "<i8"), (r.last, "<i8"))),
            )
            for r in rows
        }

    def last_holder(self, keys: np.ndarray, n_shards: int, min_docs: int) -> np.ndarray:
        """The largest doc_id that holds each line, or the least integer where it is not frequent."""
        out = np.full(keys.size, np.iinfo(np.int64).min)
        shard_of = (keys % np.uint64(n_shards)).astype(np.int64)
        for shard, (phash, fingerprints, counts, last) in self.shards.items():
            at = np.flatnonzero(shard_of == shard)
            number = phash.number(keys[at])
            known = (number >= 0) & (fingerprints[number] == keys[at]) & (counts[number] >= min_docs)
            out[at[known]] = last[number[known]]
        return out


def _index_shard(table: pa.Table) -> pa.Table:
    keys = table.column("key").to_numpy().view(np.uint64)
    phash = PerfectHash.build(keys)
    order = np.argsort(phash.number(keys))
    values = {
        "sizes": phash.sizes, "bits": phash.bits, "fingerprints": keys[order],
        "counts": table.column("n").to_numpy()[order], "last": table.column("last").to_numpy()[order],
    }
    return pa.table(
        {"shard": table.column("shard")[:1]} | {k: pa.array([v.tobytes()], pa.binary()) for k, v in values.items()}
    )


def frequent_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``key, n, last``: hash, number of documents and largest doc_id of each frequent line."""

    def make():
        def keys(doc_id, text):
            found = {line_key(line, min_chars) for line in (text or "").split("\n")} - {None}
            return [(k - (1 << 64) if k >> 63 else k, doc_id) for k in found]

        return keys

    lines = map_rows(docs.select("doc_id", "text"), make, "key bigint, doc_id bigint")
    return (
        lines.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("last"))
        .where(F.col("n") >= min_docs)
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
    max_index_bytes: int = 64 << 20, shard_lines: int = 500_000,
) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and columns ``n_lines`` and ``n_dropped``.

    A line counts by its hash without outer blanks and with A-Z lowered. Lines of at least
    ``min_chars`` characters found in at least ``min_docs`` documents stay only in the document
    with the largest doc_id that holds them. A missing or empty text is one empty line and
    comes back empty. Repeated rows count as documents of their own; rows without a doc_id lose
    every frequent line that another document holds. Input columns named ``n_lines`` or
    ``n_dropped`` are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    frequent = stored(frequent_lines(docs, min_chars, min_docs), "frequent-lines")
    total = frequent.count()
    if 32 * total > max_index_bytes:
        return _drop_by_join(docs, frequent, min_chars)
    n_shards = max(1, -(-total // shard_lines))
    sharded = frequent.withColumn("shard", F.expr(
        f"cast((((key >>> 1) % {n_shards}) * 2 + (key & 1)) % {n_shards} as bigint)"  # key as unsigned
    ))
    index = docs.sparkSession.sparkContext.broadcast(
        LineIndex(sharded.groupBy("shard").applyInArrow(_index_shard, SHARD_SCHEMA).collect())
    )
    return _thin(docs, min_chars, lambda keys, _: index.value.last_holder(keys, n_shards, min_docs))


def _drop_by_join(docs: DataFrame, frequent: DataFrame, min_chars: int) -> DataFrame:
    """The same for an index too large to send out: lines meet the frequent ones in a join."""

    def make():
        def keys(doc_id, text):
            found = {line_key(line, min_chars) for line in (text or "").split("\n")} - {None}
            return [(k - (1 << 64) if k >> 63 else k, doc_id) for k in found]

        return keys

    lines = map_rows(docs.select("doc_id", "text"), make, "key bigint, doc_id bigint").distinct()
    drops = (
        lines.join(frequent, "key").where(F.col("doc_id").isNull() | (F.col("doc_id") < F.col("last")))
        .groupBy(F.col("doc_id").alias("_holder")).agg(F.collect_set("key").alias("_drops"))
    )
    joined = docs.join(drops, docs["doc_id"].eqNullSafe(drops["_holder"]), "left").drop("_holder")

    def last_holder(keys, drops):
        gone = np.array([k for d in drops for k in d or ()], np.int64).view(np.uint64)
        return np.where(np.isin(keys, gone), np.iinfo(np.int64).max, np.iinfo(np.int64).min)

    return _thin(joined, min_chars, last_holder, step=1)


def _thin(docs: DataFrame, min_chars: int, last_holder, step: int = 500) -> DataFrame:
    kept = [f for f in docs.schema.fields if f.name != "_drops"]
    schema = StructType([
        *(StructField("text", StringType()) if f.name == "text" else f for f in kept),
        StructField("n_lines", LongType()), StructField("n_dropped", LongType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                lines = [(t or "").split("\n") for t in batch.column("text").to_pylist()]
                places = [
                    (row, n, key) for row, own in enumerate(lines) for n, line in enumerate(own)
                    if (key := line_key(line, min_chars)) is not None
                ]
                keys = np.array([p[2] for p in places], np.uint64)
                drops = batch.column("_drops").to_pylist() if "_drops" in batch.schema.names else ()
                last = last_holder(keys, drops).tolist()
                ids = batch.column("doc_id").to_pylist()
                gone: dict[int, set[int]] = {}
                for (row, n, _), holder in zip(places, last, strict=True):
                    if holder > (-(1 << 63) if ids[row] is None else ids[row]):
                        gone.setdefault(row, set()).add(n)
                for row, drop in gone.items():
                    lines[row] = [x for n, x in enumerate(lines[row]) if n not in drop]
                dropped = [len(gone.get(row, ())) for row in range(len(lines))]
                texts = pa.array(["\n".join(own) for own in lines], arrow.field("text").type)
                columns = [texts if f.name == "text" else batch.column(f.name) for f in kept]
                n_lines = pa.array([len(o) + d for o, d in zip(lines, dropped, strict=True)], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*columns, n_lines, pa.array(dropped, pa.int64())], schema=arrow
                )

    return docs.mapInArrow(run, schema)
