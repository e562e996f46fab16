"""Cut passages that occur more than once in a corpus, byte by byte.

A rolling hash marks trigger places that depend only on the bytes around them, so equal
passages are cut into equal phrases wherever they stand. The starting places of passages form
blocks before each trigger. Two strings decide most blocks at once: the *core*, which every
passage of the block contains, and the *cover*, which contains them all. A core that occurs
once rules its block out; a cover that occurs again takes the whole block. Only where copies
begin to differ are single passages compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripstar.llm.common import stored

_STEP = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(400).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
TRIGGER_BYTES, TRIGGER_GAP, CELL = 16, 64, 96


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64."""
    out = []
    for base in (_STEP, pow(_STEP, -1, 1 << 64)):
        powers = np.full(size, np.uint64(base))
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def _mixed(sums: np.ndarray) -> np.ndarray:
    """Spread every bit of the sums over the bits below it, in place."""
    sums ^= sums >> np.uint64(31)
    sums *= np.uint64(0xBF58476D1CE4E5B9)
    sums ^= sums >> np.uint64(29)
    return sums


class Hashes:
    """64-bit hashes of any substrings of some bytes."""

    def __init__(self, data: bytes):
        size = 1 << max(17, (len(data) + 1).bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[np.frombuffer(data, np.uint8)] * powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray, salt=0) -> np.ndarray:
        out = (self.sums[end] - self.sums[start]) * self.inverse[start] + np.asarray(salt).astype(np.uint64)
        return _mixed(out).view(np.int64)

    def of_every(self, length: int) -> np.ndarray:
        """The unsigned hashes of all substrings of ``length`` bytes, in order."""
        out = self.sums[length:] - self.sums[:-length]
        out *= self.inverse[: out.size]
        return _mixed(out)


def start_blocks(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """``core, cover, start, n``: blocks of ``n`` starts of ``length``-byte strings of ``data``."""
    last = len(data) - length
    if last < 0:
        return (np.zeros(0, np.int64),) * 4
    hashes = Hashes(data)
    trigger = np.flatnonzero(hashes.of_every(TRIGGER_BYTES) < np.uint64((1 << 64) // TRIGGER_GAP))
    reach = length - TRIGGER_BYTES  # from a start to the last trigger that its string contains
    first = np.concatenate(([0], trigger + 1))  # the first start of all, and the one after each trigger
    cell = np.arange(reach // CELL + 1)[:, None]
    near = trigger - cell * CELL  # the last start of every cell before every trigger
    low = np.maximum(near - CELL + 1, np.maximum(first[:-1], trigger - reach))
    high = np.minimum(near, last)
    on = low <= high
    low, high, near, (nth, at) = low[on], high[on], near[on], np.nonzero(on)
    core = hashes.of(near, near - CELL + 1 + length, nth + 1)
    cover = hashes.of(low, high + length, trigger[at] - high)
    # Strings without a trigger stand alone.
    end = np.minimum(np.append(trigger, len(data)) - reach, last + 1)
    alone = [np.arange(first[gap], end[gap]) for gap in np.flatnonzero(first < end)]
    if not alone:
        return core, cover, low, high - low + 1
    alone = np.concatenate(alone)
    own = hashes.of(alone, alone + length)
    return (
        np.r_[core, own], np.r_[cover, own], np.r_[low, alone],
        np.r_[high - low + 1, np.ones(alone.size, np.int64)],
    )


def _ranges(start: np.ndarray, n: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by ``length``-byte strings, ``n`` of them from each ``start`` on."""
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate((start + n)[order] - 1 + length)
    first = np.flatnonzero(np.r_[True, start[1:] > end[:-1]])
    return list(zip(start[first].tolist(), end[np.r_[first[1:], start.size] - 1].tolist(), strict=True))


def _of_documents(docs: DataFrame, ids: DataFrame, max_ids: int = 1_000_000) -> DataFrame:
    """The rows of ``docs`` that ``ids`` names; a short list of ids is sent to where they lie."""
    ids = stored(ids.select("row_key").distinct(), "row-keys")
    return docs.join(F.broadcast(ids) if ids.count() <= max_ids else ids, "row_key", "left_semi")


def cut_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans`` for every row of ``docs``.

    Each byte goes that lies in a string of ``length`` bytes which also starts anywhere else, in
    the same document or another; overlaps count. ``kept`` are the bytes that are left (a cut may
    fall within a character), ``n_spans`` the number of maximal runs removed. A missing text is
    an empty one. Repeated rows are each other's copies and lose what is long enough. Other
    columns are ignored.
    """
    # Rows with equal doc_id and text have equal results, so together they are one key.
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "row_key", F.xxhash64("doc_id", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["core", "cover", "row_key", "start", "n"]
        for batch in batches:
            parts, size = [], 0
            for key, text in zip(batch.column("row_key").to_pylist(), batch.column("text").to_pylist(), strict=True):
                core, cover, start, n = start_blocks(text.encode("utf-8", "surrogatepass"), length)
                parts.append((core, cover, np.full(core.size, key), start, n))
                size += core.size
                if size > 100_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts, strict=True)], names=names)
                    parts, size = [], 0
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts, strict=True)], names=names)

    blocks = docs.where(F.octet_length("text") >= length).select("row_key", "text").mapInArrow(
        run, "core bigint, cover bigint, row_key bigint, start bigint, n bigint"
    )
    again = stored(
        blocks.groupBy("core").agg(
            F.count(F.lit(1)).alias("times"), F.min("cover").alias("least"), F.max("cover").alias("most")
        ).where("times > 1").select("core", (F.col("least") == F.col("most")).alias("whole")), "repeated-cores",
    )
    shared = stored(blocks.join(again, "core").drop("core"), "shared-blocks")
    single = _single_repeats(docs, shared.where("not whole"), length)
    starts = shared.where("whole").select("row_key", "start", "n").unionAll(single)
    spans = stored(
        starts.distinct().groupBy("row_key").agg(F.collect_list(F.struct("start", "n")).alias("starts")), "repeated-starts"
    )
    touched = _of_documents(docs, spans).join(spans, "row_key").select("doc_id", "text", "starts")
    untouched = docs.join(spans.select("row_key"), "row_key", "left_anti")

    schema = StructType.fromDDL("doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            starts = batch.column("starts")
            start, n = (c.to_numpy() for c in starts.values.flatten())
            own, kept, sizes, spans = starts.offsets.to_pylist(), [], [], []
            for row, text in enumerate(batch.column("text")):
                data, parts, done = text.as_py().encode("utf-8", "surrogatepass"), [], 0
                runs = _ranges(start[own[row] : own[row + 1]], n[own[row] : own[row + 1]], length)
                for begin, end in runs:
                    parts.append(data[done:begin])
                    done = end
                kept.append(b"".join([*parts, data[done:]]))
                sizes.append(len(data))
                spans.append(len(runs))
            removed = [size - len(k) for size, k in zip(sizes, kept, strict=True)]
            columns = [batch.column("doc_id"), *map(pa.array, (kept, sizes, removed, spans))]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    zero = F.lit(0).cast("bigint")
    return touched.mapInArrow(cut, schema).unionAll(untouched.select(
        "doc_id", F.encode("text", "UTF-8").alias("kept"), F.octet_length("text").cast("bigint"), zero, zero
    ))


def _single_repeats(docs: DataFrame, mixed: DataFrame, length: int) -> DataFrame:
    """``row_key, start, n`` of repeated strings in blocks that differ between copies.

    Every distinct cover is looked at once, wherever it stands first, and answers for all.
    """
    covers = stored(
        mixed.groupBy("cover").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("row_key", "start", "n")).alias("at"))
        .groupBy("at.row_key").agg(F.collect_list(F.struct("cover", "times", "at.start", "at.n")).alias("covers")), "mixed-covers",
    )
    schema = StructType.fromDDL("string bigint, cover bigint, nth bigint, times bigint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for text, own in zip(batch.column("text").to_pylist(), batch.column("covers").to_pylist(), strict=True):
                hashes = Hashes(text.encode("utf-8", "surrogatepass"))
                cover, times, start, n = (np.array([c[k] for c in own]) for k in ("cover", "times", "start", "n"))
                nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                at = np.repeat(start, n) + nth
                columns = [hashes.of(at, at + length), np.repeat(cover, n), nth, np.repeat(times, n)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=arrow)

    texts = _of_documents(docs, covers).dropDuplicates(["row_key"])
    strings = texts.join(covers, "row_key").select("text", "covers").mapInArrow(run, schema)
    strings = stored(strings, "single-strings")
    again = strings.groupBy("string").agg(F.sum("times").alias("times")).where("times > 1").select("string")
    # Neighbouring strings of a cover make one range; a cover has a few at most.
    run_of = F.col("nth") - F.row_number().over(Window.partitionBy("cover").orderBy("nth"))
    ranges = (
        strings.join(again, "string").select("cover", "nth", run_of.alias("run"))
        .groupBy("cover", "run").agg(F.min("nth").alias("nth"), F.count(F.lit(1)).alias("many"))
    )
    return mixed.select("cover", "row_key", "start").join(ranges, "cover").select(
        "row_key", (F.col("start") + F.col("nth")).alias("start"), F.col("many").alias("n")
    )
