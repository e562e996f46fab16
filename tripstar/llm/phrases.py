"""Phrases whose words stand together more often than chance, counted over a parse of the corpus.

Texts repeat themselves. So they are first cut into chunks where the words themselves say so (at each
window of words whose hash is a multiple of some number), which cuts equal passages in equal ways
wherever they stand. Neighbouring chunks overlap by one word less than the longest phrase, and a phrase
belongs to the chunk in which it starts, so none is missed or counted twice. Each distinct chunk is then
read once, with its number of occurrences as the weight of all phrases in it.

Longer phrases are only counted where all their shorter parts may be frequent. Bitmaps of fixed size tell
tasks which parts those are: a rare part that slips through costs time but changes no count.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.common import stored

CHUNKS = "lang string, chunk binary, times bigint"
COUNTS = "lang string, phrase binary, words int, times bigint"
_HELD = 300_000  # distinct chunks a task gathers before it hands them on
_WORDS = 2_000_000  # words a task counts at once

# ASCII capitals become small, marks that end a piece become line feeds, tabs become blanks.
_PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + b".,;:!?\x0b\x0c\r" + b"\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" "
)


# ---- parsing ------------------------------------------------------------------------------

def pieces(text: bytes) -> list[bytes]:
    """The parts between punctuation marks and line ends, each as words parted by single blanks; some are empty."""
    plain = text.translate(_PLAIN)
    while b"  " in plain:
        plain = plain.replace(b"  ", b" ")
    return plain.replace(b" \n", b"\n").replace(b"\n ", b"\n").strip(b" ").split(b"\n")


def cut_piece(piece: bytes, overlap: int, every: int) -> list[bytes]:
    """The piece's chunks. A chunk that goes on ends in a blank: its last ``overlap`` words start the next."""
    words = piece.split(b" ")
    chunks, start = [], 0
    for at in range(1, len(words) - overlap + 1):
        if zlib.crc32(b" ".join(words[at : at + overlap])) % every == 0:
            chunks.append(b" ".join(words[start : at + overlap]) + b" ")
            start = at
    return [*chunks, b" ".join(words[start:])]


def parse(docs: DataFrame, overlap: int, every: int) -> DataFrame:
    """The distinct chunks of all texts (lang, text), and how often each occurs in its language.

    A piece of up to ``every`` words is one chunk.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)

        def hand_on() -> Iterator[pa.RecordBatch]:
            for lang, chunks in held.items():
                chunks.pop(b"", None)
                columns = [pa.array([lang] * len(chunks), pa.string()), pa.array(chunks.keys(), pa.binary()), pa.array(chunks.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "chunk", "times"])
            held.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
                found = pieces(text.as_py())
                held[lang].update(p for p in found if p.count(b" ") < every)
                for piece in found:
                    if piece.count(b" ") >= every:
                        held[lang].update(cut_piece(piece, overlap, every))
                if sum(map(len, held.values())) > _HELD:
                    yield from hand_on()
        yield from hand_on()

    chunks = docs.mapInArrow(run, CHUNKS)
    return stored(chunks.groupBy("lang", "chunk").agg(F.sum("times").alias("times")), "chunks")


# ---- counting -----------------------------------------------------------------------------

class FrequentParts:
    """A bitmap of hashed phrases: says no only to phrases that are not in the table it was made from."""

    def __init__(self, phrases: DataFrame, bits: int):
        """``bits`` is a power of two; the bitmap reaches the driver and the tasks whole."""
        place = F.crc32(F.concat("lang", F.lit("\n"), "phrase").cast("binary")) % bits + 1
        found = phrases.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
        self.bits, self.bitmap = bits, np.zeros(bits // 8, np.uint8)
        for row in found.groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bitmap")).collect():
            part = np.frombuffer(row.bitmap, np.uint8)
            at = (row.bucket - 1) * part.size
            self.bitmap[at : at + part.size] = part[: self.bitmap.size - at]

    def __call__(self, lang: str, phrases: pa.Array) -> np.ndarray:
        start = zlib.crc32(lang.encode() + b"\n")
        place = np.fromiter((zlib.crc32(p, start) for p in phrases.to_pylist()), np.int64, len(phrases)) % self.bits
        return (self.bitmap[place >> 3] >> (place & 7) & 1).astype(bool)


def _later(at: np.ndarray, n: int) -> np.ndarray:
    return np.concatenate([at[n:], np.full(min(n, at.size), -1)])


def _pair(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct pairs by place (-1: none), and give a place of each."""
    at = np.flatnonzero((left >= 0) & (right >= 0))
    numbers, distinct = pd.factorize(left[at] * (right.max(initial=0) + 1) + right[at])
    out, place = np.full(left.size, -1), np.zeros(distinct.size, np.int64)
    out[at], place[numbers] = numbers, at
    return out, place


def count_chunks(
    lang: str, chunks: pa.Array, times: np.ndarray, overlap: int, shortest: int, longest: int, frequent: FrequentParts | None
) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """``words, phrases, times`` for phrases of ``shortest`` to ``longest`` words, in chunks of one language.

    ``frequent`` knows the parts of ``shortest - 1`` words that may be frequent; phrases with any other
    part are left out.
    """
    # A line feed closes each chunk; an empty word before it says that the chunk goes on.
    words = pc.split_pattern(pc.binary_join_element_wise(chunks, b"\n", b" "), b" ").flatten().dictionary_encode()
    ids, kinds = words.indices.to_numpy().astype(np.int64), words.dictionary
    ends, goes_on = (np.flatnonzero(ids == pc.index(kinds, mark).as_py()) for mark in (b"\n", b""))
    weight = np.repeat(times, np.diff(ends, prepend=-1))
    starts, part = np.ones(ids.size, bool), ids.copy()
    part[ends] = part[goes_on] = -1
    for back in range(1, overlap + 1):
        starts[goes_on - back] = False  # these belong to the next chunk

    def text(first: np.ndarray, n: int) -> pa.Array:
        return pc.binary_join_element_wise(*[kinds.take(pa.array(ids[first + i])) for i in range(n)], b" ")

    def summed(phrase: np.ndarray, first: np.ndarray, n: int) -> tuple[int, pa.Array, np.ndarray]:
        at = np.flatnonzero(starts & (phrase >= 0))
        total = np.bincount(phrase[at], weight[at], first.size).astype(np.int64)
        return n, text(first[total > 0], n), total[total > 0]

    first = np.zeros(len(kinds), np.int64)
    first[ids] = np.arange(ids.size)
    if shortest == 1:
        yield summed(part, first, 1)
    size, single = max(shortest - 1, 1), part
    for n in range(1, size):
        part, first = _pair(part, _later(single, n))
    if frequent is not None:
        part[~np.append(frequent(lang, text(first, size)), True)[part]] = -1
    phrase = part
    for n in range(size + 1, longest + 1):
        phrase, first = _pair(phrase, _later(part, n - size))
        yield summed(phrase, first, n)


def count_phrases(
    parsed: DataFrame, overlap: int, shortest: int, longest: int, frequent: FrequentParts | None = None
) -> DataFrame:
    """``lang, phrase, words, times`` over all chunks; see ``count_chunks``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            for lang in table.column("lang").unique().to_pylist():
                own = table.filter(pc.equal(table.column("lang"), lang))
                chunks, times = own.column("chunk").combine_chunks(), own.column("times").to_numpy()
                for words, phrases, found in count_chunks(lang, chunks, times, overlap, shortest, longest, frequent):
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(lang, len(phrases)), phrases, pa.repeat(pa.scalar(words, pa.int32()), len(phrases)), pa.array(found)],
                        names=["lang", "phrase", "words", "times"],
                    )

        for batch in batches:
            held.append(batch)
            size += batch.column("chunk").nbytes // 6
            if size > _WORDS:
                yield from counted()
                held, size = [], 0
        if held:
            yield from counted()

    found = parsed.mapInArrow(run, COUNTS).groupBy("lang", "phrase", "words").agg(F.sum("times").alias("times"))
    return found.withColumn("phrase", F.col("phrase").cast("string"))


# ---- scoring ------------------------------------------------------------------------------

def _scored(phrases: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each phrase of several words with its lowest-scoring cut; equal scores go to the earliest."""
    words = F.split("phrase", " ")
    cuts = phrases.where("words > 1").select("lang", "phrase", "words", F.col("times").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.withColumns({
        "head": F.array_join(F.slice(words, F.lit(1), F.col("k")), " "),
        "rest": F.array_join(F.slice(words, F.col("k") + 1, F.col("words") - F.col("k")), " "),
    })
    for part, count in (("head", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("times").alias(count)), ["lang", part])
    whole = "cast({} as decimal(38, 0))".format
    # In decimals, since both products may pass 64 bits.
    score = F.expr(f"({whole('a')} * {whole('n')} * 1000) div ({whole('l')} * {whole('r')})")
    cuts = cuts.join(F.broadcast(sizes), "lang")  # one row per language
    best = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best")
    return cuts.groupBy("lang", "phrase", "words", "a", "n").agg(best).select("lang", "phrase", "words", "a", "best.l", "best.r", "n", "best.score")


def _covered(phrases: DataFrame) -> DataFrame:
    """For every phrase inside a longer one, how often the most frequent longer one occurs.

    Longer phrases by one word are enough: any longer one holds such a phrase, at least as frequent.
    """
    words, n = F.split("phrase", " "), F.col("words")
    inner = F.explode(F.array(F.slice(words, F.lit(1), n - 1), F.slice(words, F.lit(2), n - 1)))
    parts = phrases.where("words > 2").select("lang", inner.alias("inner"), "times")
    return parts.groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("times").alias("longer"))


def collocations(
    docs: DataFrame, least: int = 100, longest: int = 5, covered: int = 100, best: int = 2000, every: int = 16,
    bits: int = 1 << 28,
) -> DataFrame:
    """The ``best`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty). Capitals A-Z count as small letters;
    phrases are runs of 2 to ``longest`` words between blanks that no punctuation mark or line end parts.
    A phrase counts if it occurs ``a >= least`` times. Cut in two parts that occur ``l`` and ``r`` times among
    ``n`` words, it scores ``floor(1000 * a * n / (l * r))``; its lowest-scoring cut counts. Left out are
    phrases inside a longer one that occurs at least ``covered`` percent as often. Equal scores rank by
    ``a``, then by the phrase's bytes. Repeated rows count as often as they stand; no texts give no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    overlap = longest - 1
    parsed = parse(texts, overlap, every)
    words = stored(count_phrases(parsed, overlap, 1, 1), "words")
    sizes = words.groupBy("lang").agg(F.sum("times").alias("n"))
    enough = F.col("times") >= least
    found = words.where(enough)
    pairs = stored(count_phrases(parsed, overlap, 2, 2, FrequentParts(found, bits)).where(enough), "pairs")
    longer = stored(count_phrases(parsed, overlap, 3, longest, FrequentParts(pairs, bits)).where(enough), "phrases")
    phrases = found.unionAll(pairs).unionAll(longer)

    scored = _scored(phrases, sizes).join(_covered(phrases), ["lang", "phrase"], "left")
    kept = scored.where(F.coalesce(F.col("longer") * 100 < F.col("a") * covered, F.lit(True)))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each portion first, so that no task ranks all phrases of a language.
    portion = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    lead = kept.withColumn("rank", F.row_number().over(portion)).where(F.col("rank") <= best)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")
    return lead.withColumn("rank", rank).where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
