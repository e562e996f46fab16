"""Find passages of benchmark items in documents, small changes included.

An item of ``m`` characters that occurs with at most ``k`` edits shares at least
``m - q + 1 - k * q`` character q-grams with that place, all within ``k`` diagonals of each
other. So a document's shared q-grams are counted in overlapping diagonal bands, and only
bands that reach the count are aligned. Short items, of which a few edits spoil most long
q-grams, are found by shorter ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAKS = "doc_id bigint, item_id bigint, start bigint, end bigint, edits bigint"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SEPARATOR = "\0"


def fold(text: str) -> str:
    """Lower case and one kind of blank, character by character so that places stay the same."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(x if len(x := c.lower()) == 1 else c for c in text)
    return low.replace("\n", " ").replace("\t", " ").replace("\r", " ")


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _grams(codes: np.ndarray, q: int) -> np.ndarray:
    if codes.size < q:
        return np.zeros(0, np.uint64)
    out = np.zeros(codes.size - q + 1, np.uint64)
    for n in range(q):
        out *= _BASE
        out += codes[n : codes.size - q + 1 + n]
    return out ^ out >> np.uint64(29)


def _last_row(item: np.ndarray, region: np.ndarray) -> np.ndarray:
    """Least edits between the whole item and a stretch of the region that ends at each place."""
    steps = np.arange(region.size + 1)
    row = np.zeros(region.size + 1, np.int64)
    for n, c in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = n
        np.minimum(row[:-1] + (region != c), row[1:] + 1, out=new[1:])
        row = np.minimum.accumulate(new - steps) + steps
    return row


def align(item: np.ndarray, region: np.ndarray) -> tuple[int, int, int]:
    """``(edits, start, end)`` of the stretch of ``region`` closest to the item."""
    row = _last_row(item, region)
    end = int(row.argmin())
    back = _last_row(item[::-1], region[:end][::-1])
    return int(row[end]), end - int(back.argmin()), end


class ItemIndex:
    """The q-grams of folded benchmark items, and the edits that each item allows."""

    def __init__(self, items: list[tuple[int, str, int]], q: int):
        self.q = q
        self.ids, self.texts, edits = zip(*items, strict=True)
        self.edits = np.array(edits, np.int64)
        self.codes = [_codes(t) for t in self.texts]
        grams = [_grams(c, q) for c in self.codes]
        sizes = np.array([g.size for g in grams], np.int64)
        self.least = sizes - self.edits * q
        # Added to diagonals, so that no band has a number below zero.
        self.shift = int((sizes + self.edits).max()) + q
        every = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.item = np.repeat(np.arange(sizes.size), sizes)[order]
        self.place = np.concatenate([*(np.arange(n) for n in sizes), np.zeros(0, np.int64)])[order].astype(np.int64)
        self.grams, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        self.known = np.zeros(1 << 20, bool)
        self.known[self.grams >> np.uint64(44)] = True

    def leaks(self, text: str, starts: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(item, start, end, edits)`` of each item's passages in folded, joined documents.

        ``starts`` has the place of every document in ``text`` and where a next one would begin.
        """
        codes = _codes(text)
        grams = _grams(codes, self.q)
        at = np.flatnonzero(self.known[grams >> np.uint64(44)])
        slot = np.minimum(np.searchsorted(self.grams, grams[at]), max(self.grams.size - 1, 0))
        real = self.grams[slot] == grams[at]
        at, slot = at[real], slot[real]
        n = self.count[slot]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        posting = np.repeat(self.first[slot], n) + nth
        item = self.item[posting]
        width = self.edits[item] + 1
        diagonal = np.repeat(at, n) - self.place[posting] + self.shift
        band = diagonal // width
        # Every diagonal lies in two bands, each twice as wide as the shift that edits can cause.
        key = np.concatenate([item << 40 | band, item << 40 | (band - 1)])
        key, shared = np.unique(key, return_counts=True)
        key = key[shared >= self.least[key >> 40]]
        ends: dict[int, int] = {}
        for i, low in sorted((k >> 40, ((k & (1 << 40) - 1) * int(self.edits[k >> 40] + 1)) - self.shift) for k in key.tolist()):
            size, budget = self.codes[i].size, int(self.edits[i])
            doc = int(np.clip(np.searchsorted(starts, low + budget + size // 2, side="right"), 1, len(starts) - 1))
            start = max(int(starts[doc - 1]), low - budget, ends.get(i, 0))
            stop = min(low + 2 * (budget + 1) + size + budget, int(starts[doc]) - 1)
            if stop - start < size - budget:
                continue
            exact = text.find(self.texts[i], start, stop)
            if exact >= 0:
                edits, begin, end = 0, exact, exact + size
            else:
                edits, begin, end = align(self.codes[i], codes[start:stop])
                begin, end = begin + start, end + start
            if edits <= budget:
                ends[i] = end
                yield i, begin, end, edits


def index_items(items: list[tuple[int, str]], q: int, edit_share: float) -> list[ItemIndex]:
    """Indexes that together hold every item of ``q`` characters or more.

    A place with all permitted edits must still share one q-gram in four with its item. Items too
    short for that at ``q`` go into an index of their own, whose q-grams are short enough for all.
    """
    long, short, short_q = [], [], q
    for item_id, text in items:
        if len(text) >= q:
            edits = int(edit_share * len(text))
            fitting = 3 * (len(text) + 1) // (3 + 4 * edits)
            (long if fitting >= q else short).append((item_id, fold(text), edits))
            short_q = min(short_q, fitting)
    if short_q < 2:
        raise ValueError(f"an edit_share of {edit_share} leaves too little of an item to search for")
    return [ItemIndex(own, size) for own, size in ((long, q), (short, short_q)) if own]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, q: int = 9, edit_share: float = 0.08, block_chars: int = 4_000_000
) -> DataFrame:
    """``doc_id, item_id, start, end, edits``: where ``docs`` hold items of ``benchmark``.

    An item counts as found where at most ``edit_share`` of its characters differ, whatever the
    case or kind of blanks. Places count characters, the end excluded. Documents without a
    finding, a missing or an empty text give no rows; so do items shorter than ``q``. Repeated
    rows of ``docs`` repeat their findings, repeated items count once. The benchmark is sent out
    in blocks of about ``block_chars`` characters, with one pass over ``docs`` for each.
    """
    benchmark = benchmark.select("item_id", "text").where("text is not null").distinct()
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_chars))
    passes = []
    for n in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == n).collect()
        index = docs.sparkSession.sparkContext.broadcast(
            index_items(sorted(map(tuple, items), key=lambda x: (x[0] is None, x)), q, edit_share)
        )
        passes.append(docs.select("doc_id", "text").mapInArrow(_search(index), LEAKS))
    out = passes[0]
    for more in passes[1:]:
        out = out.unionAll(more)
    return out


def _search(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = index.value
        for batch in batches:
            rows = []
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for low, high in _portions(texts):
                folded = [fold(t or "") for t in texts[low:high]]
                starts = np.cumsum([0, *(len(t) + 1 for t in folded)])
                joined = _SEPARATOR.join(folded)
                for items in indexes:
                    for i, begin, end, edits in items.leaks(joined, starts):
                        doc = int(np.searchsorted(starts, begin, side="right")) - 1
                        first = int(starts[doc])
                        rows.append((ids[low + doc], items.ids[i], begin - first, end - first, edits))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], names=["doc_id", "item_id", "start", "end", "edits"]
            )

    return run


def _portions(texts: list[str | None], chars: int = 400_000) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``chars`` characters together, or one long text."""
    low = size = 0
    for n, text in enumerate(texts):
        size += len(text or "")
        if size >= chars:
            yield low, n + 1
            low, size = n + 1, 0
    if low < len(texts):
        yield low, len(texts)
