"""Compressed files of token ids, coded in blocks that can be read on their own.

A file is a table of block groups. Within a group, documents follow each other as one stream
of ids that is cut into blocks of equal length. Every block has its own range coder, model and
checksum. The coder is a range variant of asymmetric numeral systems: it codes a block from its
end to its start, so that decoding, from start to end, needs no carries. The probability of the next id mixes three predictions: what last followed the two
ids before it, what last followed the one before it, and how frequent ids are in the group.
The weights of the mixture adapt to how often each prediction came true. All blocks of a group
advance together, one id at a time, as columns of numpy arrays.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.llm.tokens import worker_encoder

FORMAT = (
    "part int, nth int, n_ids bigint, doc_ids binary, lengths binary, table binary, "
    "block_words binary, checksums binary, words binary"
)
BLOCK = 4096  # ids per block
GROUP = 4_000_000  # ids after which a group is closed
_TOTAL, _SHARES = 24, 18  # bits of all probabilities, and of the frequencies of ids
_LEAST = 1 << 31  # a coder's state stays between this and 2**32 times as much


class Frequencies:
    """Rounded shares of the ids of a group; ids are known by their rank from here on."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        self.ids = ids
        self.kind = np.uint16 if ids.size < 65_535 else np.uint32
        spare = (1 << _SHARES) - ids.size
        if spare < 0:
            raise ValueError(f"a group can hold {1 << _SHARES} different ids at most, not {ids.size}")
        ends = np.cumsum(counts)
        self.edges = np.r_[0, ends * spare // max(int(ends[-1]), 1) + np.arange(1, ids.size + 1)].astype(np.int64)
        self.edges[-1] = 1 << _SHARES
        self.rank_at = np.repeat(np.arange(ids.size, dtype=self.kind), np.diff(self.edges))


class Mixture:
    """The adaptive part of the model, for all blocks at once."""

    def __init__(self, blocks: int, frequencies: Frequencies):
        self.n, self.kind = blocks, frequencies.kind
        self.none = np.iinfo(self.kind).max
        self.after_one = np.full(blocks << 12, self.none, self.kind)
        self.after_two = np.full(blocks << 13, self.none, self.kind)
        self.hit = np.full((2, blocks * 8), 1 << (_TOTAL - 3), np.int64)  # odds of each prediction, by state
        self.row = np.arange(blocks) << np.array([[3], [12], [13]])  # where each block's part of the tables begins
        self.last, self.before = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)
        self.luck = np.zeros(blocks, np.uint8)

    def predict(self, n: int):
        """For the first ``n`` blocks: both predicted ranks and the room given to each.

        However sure they are, every other id keeps a share: at least ``1 << _SHARES`` are left over.
        """
        state, slot_one, slot_two = self.row[:, :n]
        key = self.last[:n] * 0x9E3B
        self.slot_one = (key >> 4 & 4095) + slot_one
        key += self.before[:n] * 0x85EB5
        self.slot_two = (key >> 5 & 8191) + slot_two
        self.one, self.two = self.after_one[self.slot_one], self.after_two[self.slot_two]
        same, unseen = (self.one == self.two).view(np.uint8), (self.two == self.none).view(np.uint8)
        self.state = state + (same * 2 + unseen * 4 + self.luck[:n])
        self.odds_two, self.odds_one = self.hit[0][self.state], self.hit[1][self.state]
        room_two = (self.odds_two * 15 >> 4) + 1
        room_one = (((1 << _TOTAL) - (1 << _SHARES) - 1 - room_two) * self.odds_one >> _TOTAL) + 1
        return room_two, room_one

    def learn(self, rank: np.ndarray, two: np.ndarray, one: np.ndarray) -> None:
        """Take in the next ranks, and where the longer or only the shorter prediction was right."""
        n = rank.size
        self.hit[0][self.state] = self.odds_two + (two * (1 << _TOTAL) - self.odds_two >> 5)
        self.hit[1][self.state] = self.odds_one + (one * (1 << _TOTAL) - self.odds_one >> 5) * ~two
        self.after_one[self.slot_one] = rank
        self.after_two[self.slot_two] = rank
        self.luck[:n] = two | one
        self.before[:n] = self.last[:n]
        self.last[:n] = rank


def _steps(size: int) -> Iterator[tuple[int, int]]:
    """``(place, blocks that reach it)``; only the last block can be shorter."""
    blocks = -(-size // BLOCK)
    short = size - (blocks - 1) * BLOCK
    for t in range(min(size, BLOCK)):
        yield t, blocks - (t >= short)


def _ranks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids in order, each id's place among them, and how often each occurs."""
    if ids.max(initial=0) >= 1 << 22:
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)
    distinct = np.flatnonzero(counts)
    rank = np.zeros(counts.size, np.int32)
    rank[distinct] = np.arange(distinct.size)
    return distinct, rank[ids], counts[distinct]


def encode_ids(ids: np.ndarray) -> dict[str, bytes]:
    """The coded blocks of a stream of 32-bit ids, with all that is needed to decode them."""
    distinct, rank, counts = _ranks(ids)
    frequencies = Frequencies(distinct, counts)
    blocks = -(-ids.size // BLOCK)
    columns = np.zeros(blocks * BLOCK, frequencies.kind)
    columns[: ids.size] = rank
    columns = np.ascontiguousarray(columns.reshape(blocks, BLOCK).T)
    model, edges = Mixture(blocks, frequencies), frequencies.edges
    starts, sizes = np.zeros((BLOCK, blocks), np.uint32), np.zeros((BLOCK, blocks), np.uint32)
    for t, n in _steps(ids.size):
        x = columns[t, :n]
        room_two, room_one = model.predict(n)
        two = x == model.two
        one = (x == model.one) & ~two
        starts[t, :n], sizes[t, :n] = _interval(edges, x, two, one, room_two, room_one)
        model.learn(x, two, one)
    del model, columns
    state, sent = np.full(blocks, _LEAST, np.uint64), np.zeros((BLOCK, blocks), bool)
    for t, n in reversed(list(_steps(ids.size))):
        start, size, own = starts[t, :n].astype(np.uint64), sizes[t, :n].astype(np.uint64), state[:n]
        full = own >= size << np.uint64(63 - _TOTAL)
        sent[t, :n], starts[t, :n] = full, own & np.uint64(0xFFFFFFFF)  # the words take the place of the starts
        own >>= full * np.uint64(32)
        whole = own // size
        own += whole * (np.uint64(1 << _TOTAL) - size) + start
    words = starts.T[sent.T].astype("<u4")
    checksums = [zlib.crc32(ids[at : at + BLOCK].astype("<u4").tobytes()) for at in range(0, ids.size, BLOCK)]
    return {
        "table": zlib.compress(np.r_[np.diff(distinct, prepend=0), counts].astype("<u4").tobytes()),
        "block_words": sent.sum(axis=0).astype("<u4").tobytes(), "checksums": np.array(checksums, "<u4").tobytes(),
        "words": state.astype("<u8").tobytes() + words.tobytes(),
    }


def _interval(
    edges: np.ndarray, x: np.ndarray, two: np.ndarray, one: np.ndarray, room_two: np.ndarray, room_one: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where the range of each rank ``x`` starts and its size, out of ``1 << _TOTAL``."""
    predicted = room_two + room_one
    others = (1 << _TOTAL) - predicted
    start = edges[x] * others >> _SHARES
    size = (edges[1:][x] * others >> _SHARES) - start
    start += predicted
    np.copyto(start, room_two, where=one)
    np.copyto(size, room_one, where=one)
    np.copyto(start, 0, where=two)
    np.copyto(size, room_two, where=two)
    return start, size


def decode_ids(size: int, table: bytes, block_words: bytes, checksums: bytes, words: bytes) -> np.ndarray:
    """The ids that ``encode_ids`` was given; raises ``ValueError`` where a checksum differs."""
    distinct, counts = np.frombuffer(zlib.decompress(table), "<u4").astype(np.int64).reshape(2, -1)
    frequencies = Frequencies(np.cumsum(distinct), counts)
    blocks = -(-size // BLOCK)
    state = np.frombuffer(words, "<i8", blocks).copy()
    stream = np.frombuffer(words + b"\0" * 4, "<u4", offset=8 * blocks)
    place = np.r_[0, np.cumsum(np.frombuffer(block_words, "<u4").astype(np.int64))[:-1]]
    model, edges = Mixture(blocks, frequencies), frequencies.edges
    columns = np.zeros((BLOCK, blocks), frequencies.kind)
    top, most = (1 << _SHARES) - 1, frequencies.kind(frequencies.ids.size - 1)
    for t, n in _steps(size):
        room_two, room_one = model.predict(n)
        predicted = room_two + room_one
        own = state[:n]
        value = own & (1 << _TOTAL) - 1
        two = value < room_two
        one = (value < predicted) & ~two
        # The division is exact enough: its operands have 42 and 24 bits.
        share = ((np.maximum(value - predicted, 0) + 1 << _SHARES) - 1) / ((1 << _TOTAL) - predicted)
        x = frequencies.rank_at[np.minimum(share.astype(np.int64), top)]
        np.copyto(x, model.one, where=one)
        np.copyto(x, model.two, where=two)
        x = np.minimum(x, most)  # only a damaged stream leads to a rank that no id has, or beyond its own end
        start, room = _interval(edges, x, two, one, room_two, room_one)
        own >>= _TOTAL
        own *= room
        own += value - start
        at = np.flatnonzero(own < _LEAST)
        own[at] = own[at] << 32 | stream[np.minimum(place[at], stream.size - 1)]
        place[at] += 1
        columns[t, :n] = x
        model.learn(x, two, one)
    ids = frequencies.ids[columns.T.ravel()[:size]].astype("<u4")
    found = [zlib.crc32(ids[at : at + BLOCK].tobytes()) for at in range(0, size, BLOCK)]
    damaged = np.flatnonzero(np.array(found, np.uint32) != np.frombuffer(checksums, "<u4"))
    if damaged.size:
        raise ValueError(f"damaged blocks of {BLOCK} ids: {damaged.tolist()}")
    return ids


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Write the ids of all documents, each followed by ``end_id``, in ascending doc_id order.

    A missing or empty text is its end id alone. Rows without a doc_id come first, repeated rows
    follow each other. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(tokenizer_path), end_id.to_bytes(4, "little")
        part, nth, doc_ids, streams, size = TaskContext.get().partitionId(), 0, [], [], 0

        def group() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(streams), "<u4")
            row = {
                "part": part, "nth": nth, "n_ids": ids.size,
                "doc_ids": ",".join("" if d is None else str(d) for d in doc_ids).encode(),
                "lengths": np.array([len(s) // 4 for s in streams], "<i8").tobytes(), **encode_ids(ids),
            }
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        arrow = pa.schema([
            ("part", pa.int32()), ("nth", pa.int32()), ("n_ids", pa.int64()),
            *((c, pa.binary()) for c in ("doc_ids", "lengths", "table", "block_words", "checksums", "words")),
        ])
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                doc_ids.append(doc_id)
                streams.append(encoder.encode(text.as_py()) + end)
                size += len(streams[-1]) // 4
                if size >= GROUP:
                    yield group()
                    nth, doc_ids, streams, size = nth + 1, [], [], 0
        if streams:
            yield group()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, FORMAT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids``: each document's ids (little-endian, four bytes each) from the files.

    ``start`` counts the ids of all documents before it. Damaged blocks raise an error.
    """
    groups = spark.read.schema(FORMAT).parquet(path)
    sizes = groups.select("part", "nth", "n_ids")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per written partition
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.sum("n").over(earlier).alias("before"))
    within = Window.partitionBy("part").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "nth", F.sum("n_ids").over(within).alias("within")).join(parts, "part")
    starts = starts.select("part", "nth", (F.coalesce("before", F.lit(0)) + F.coalesce("within", F.lit(0))).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                n_ids, doc_ids, lengths, *coded, first = (c[row].as_py() for c in batch.columns)
                ids = decode_ids(n_ids, *coded).tobytes()
                ends = np.cumsum(np.frombuffer(lengths, "<i8"))
                for low in range(0, ends.size, 1000):
                    own = ends[low : low + 1000]
                    begin = np.r_[ends[low - 1] if low else 0, own[:-1]]
                    names = doc_ids.split(b",")[low : low + 1000]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([int(d) if d else None for d in names], pa.int64()), pa.array(begin + first),
                        pa.array([ids[4 * b : 4 * e] for b, e in zip(begin.tolist(), own.tolist(), strict=True)], pa.binary()),
                    ], names=["doc_id", "start", "ids"])

    wanted = ["n_ids", "doc_ids", "lengths", "table", "block_words", "checksums", "words", "first"]
    return groups.join(starts, ["part", "nth"]).select(wanted).mapInArrow(run, "doc_id bigint, start bigint, ids binary")
