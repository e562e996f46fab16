"""Pack token sequences of documents into as few training sequences as possible.

Lengths are small integers, so a histogram of them describes the whole corpus in at most
``capacity`` numbers. The packing is planned on that histogram by linear grouping: large
lengths are rounded up within groups of equal size, the few rounded sizes are combined into
configurations that fill a sequence, real lengths take the places of the rounded ones, and
small pieces go where they fit best. The plan is a short list of templates with repeat
counts; every document then looks up its own place, so no task ever sees the whole corpus.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.common import map_rows, stored
from tripstar.llm.tokens import worker_encoder

PLACED = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens of each document's ids and end token.

    ``part`` and ``nth`` number the pieces of equal length within a task, from 0.
    """

    def make():
        encoder, end = worker_encoder(tokenizer_path), end_id.to_bytes(4, "little")
        part, seen = TaskContext.get().partitionId(), Counter()

        def pieces(doc_id, text):
            ids = encoder.encode(text) + end
            for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                piece = ids[at : at + 4 * capacity]
                length = len(piece) // 4
                yield doc_id, n, at // 4, length, zlib.crc32(piece), part, seen[length]
                seen[length] += 1

        return pieces

    return map_rows(
        docs.select("doc_id", "text"), make,
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint",
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = 4096
) -> DataFrame:
    """Give every piece of every document its sequence and its place there.

    Only documents longer than ``capacity`` are cut. A missing or empty text is its end token
    alone; repeated rows are packed as often as they occur; an empty table gives an empty one.
    Other columns of ``docs`` are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, end_id, capacity), "pieces")
    counts = stored(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    # At most `capacity` rows, however many documents there are.
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = slot_runs(pack_lengths(histogram, capacity))

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    numbered = pieces.join(firsts, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("nth")).alias("nth")
    )

    def place(batches):
        for batch in batches:
            length, nth = (batch.column(c).to_numpy() for c in ("length", "nth"))
            at = np.searchsorted(runs["key"], (length << 40) + nth, side="right") - 1
            within = nth - (runs["key"][at] & ((1 << 40) - 1))
            sequence = runs["sequence"][at] + within // runs["each"][at]
            offset = runs["offset"][at] + within % runs["each"][at] * length
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence), pa.array(offset)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return numbered.mapInArrow(place, PLACED)


def slot_runs(templates: list[tuple[dict[int, int], int]]) -> dict[str, np.ndarray]:
    """For consecutive pieces of one length: the sequences and offsets they go to.

    ``key`` joins a length and the number of the run's first piece; ``each`` pieces of the run
    stand side by side in a sequence.
    """
    rows, taken, base = [], Counter(), 0
    for lengths, repeat in templates:
        offset = 0
        for length, each in lengths.items():
            rows.append(((length << 40) + taken[length], base, offset, each))
            taken[length] += each * repeat
            offset += length * each
        base += repeat
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return dict(zip(("key", "sequence", "offset", "each"), table.T.copy(), strict=True))


def pack_lengths(
    histogram: Mapping[int, int], capacity: int, groups: int = 2048, small: float = 0.3
) -> list[tuple[dict[int, int], int]]:
    """Templates ``({length: pieces}, repeats)`` that hold every length of ``histogram``.

    Lengths over ``small * capacity`` are large. The work depends on ``capacity`` and
    ``groups`` only, not on the number of pieces.
    """
    large = sorted(((s, n) for s, n in histogram.items() if n and s > small * capacity), reverse=True)
    bins = _Bins(capacity)
    for lengths, repeat in _substitute(_configure(_group(large, groups), capacity)):
        bins.add(lengths, repeat)
    for length in sorted((s for s, n in histogram.items() if n and s <= small * capacity), reverse=True):
        bins.fit(length, histogram[length])
    return bins.templates()


def _group(large: list[tuple[int, int]], groups: int) -> list[list[tuple[int, int]]]:
    """Runs of lengths, largest first, cut into groups of equally many pieces."""
    size = max(1, -(-sum(n for _, n in large) // groups))
    out, room = [], 0
    for length, n in large:
        while n:
            if not room:
                out.append([])
                room = size
            take = min(n, room)
            out[-1].append((length, take))
            n, room = n - take, room - take
    return out


def _configure(grouped: list[list[tuple[int, int]]], capacity: int):
    """Configurations of group sizes that fill a sequence best, each used as often as possible.

    Yields the groups' runs with ``{group: pieces}`` and the repeats of each configuration.
    """
    sizes = [runs[0][0] for runs in grouped]
    left = [sum(n for _, n in runs) for runs in grouped]
    plan = []
    for first in range(len(sizes)):
        while left[first]:
            use = _fullest(sizes, left, first, capacity)
            repeat = min(left[g] // k for g, k in use.items())
            for g, k in use.items():
                left[g] -= k * repeat
            plan.append((use, repeat))
    return grouped, plan


def _fullest(sizes: list[int], left: list[int], first: int, capacity: int) -> dict[int, int]:
    """One piece of group ``first`` and the pieces of it and later groups that fill up best."""
    room = capacity - sizes[first]
    within = (1 << (room + 1)) - 1
    reach, steps = 1, []  # bit s: the sum s can be made
    for g in range(first, len(sizes)):
        for _ in range(min(left[g] - (g == first), room // sizes[g])):
            grown = (reach | reach << sizes[g]) & within
            if grown == reach:
                break
            steps.append((g, reach))
            reach = grown
        if reach >> room:
            break
    use, total = Counter({first: 1}), reach.bit_length() - 1
    for g, before in reversed(steps):
        if not before >> total & 1:
            use[g] += 1
            total -= sizes[g]
    return dict(use)


def _substitute(configured):
    """Real lengths in place of the group sizes, as templates with repeats."""
    grouped, plan = configured
    runs = [list(reversed(r)) for r in grouped]
    for use, repeat in plan:
        slots = []
        for g, k in use.items():
            for _ in range(k):
                slots.append(_take(runs[g], repeat))
        while slots[0]:
            n = min(s[-1][1] for s in slots)
            yield Counter(s[-1][0] for s in slots), n
            for s in slots:
                length, have = s.pop()
                if have > n:
                    s.append((length, have - n))


def _take(runs: list[tuple[int, int]], n: int) -> list[tuple[int, int]]:
    out = []
    while n:
        length, have = runs.pop()
        take = min(have, n)
        out.append((length, take))
        n -= take
        if have > take:
            runs.append((length, have - take))
    return out


class _Bins:
    """Sequences in the making, by the room left in them."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_room: dict[int, list[tuple[dict[int, int], int]]] = {}
        self.rooms = 0  # bit r: some sequence has room r

    def add(self, lengths: Mapping[int, int], repeat: int) -> None:
        room = self.capacity - sum(s * k for s, k in lengths.items())
        self.by_room.setdefault(room, []).append((dict(lengths), repeat))
        self.rooms |= 1 << room

    def fit(self, length: int, n: int) -> None:
        """Best fit: each piece goes where the least room remains, else into a new sequence."""
        while n:
            fitting = self.rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                lengths, repeat = self.by_room[room].pop()
                if not self.by_room[room]:
                    self.rooms ^= 1 << room
            else:
                room, lengths, repeat = self.capacity, {}, n
            each = min(n, room // length)
            full = min(repeat, n // each)
            self.add({**lengths, length: each}, full)
            if fitting and repeat > full:
                self.add(lengths, repeat - full)
            n -= each * full

    def templates(self) -> list[tuple[dict[int, int], int]]:
        return [t for room in sorted(self.by_room) for t in self.by_room[room]]
