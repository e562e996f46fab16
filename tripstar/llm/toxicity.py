"""Score texts for toxicity after undoing how words are disguised.

A disguised word ("1d!0t", "i d i o t", "idiooot") is read as the output of a noisy channel:
each character may stand for the letters it resembles, or be noise or a repeat. The most
likely word is the best path through that lattice under a letter model, which is counted over
all documents; the Viterbi algorithm runs for many words at once. A linear classifier then
scores the words of the restored text. It is trained on a sample of labelled documents of
bounded size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = "abcdefghijklmnopqrstuvwxyz"
# Characters that are used in place of letters, with the letters they resemble.
RESEMBLES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
_EDGE = len(LETTERS)  # the state before a word; also any letter outside a-z
_NOISE, _RESEMBLING, _REPEAT = -6.0, -1.0, -1.5  # log-probabilities of the channel

_OUTER = ".,;:?\"'()[]{}<>*&%#-_=~`´/\\"
_DISGUISED = re.compile(r"[^\W\d_]*[^\W\d_][^\w\s]+[^\W\d_]|[\d@$!|+(€£]\w*[^\W\d_]|[^\W\d_]\w*[\d@$!|+(€£]|([^\W_])\1\1")
_SPACED = re.compile(r"(?<!\w)[\w@$!|](?:[ .\-_*][\w@$!|]){3,}(?!\w)")


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each letter follows each other one, over the whole texts of all documents."""
    size = _EDGE + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        code = np.full(256, _EDGE, np.int64)
        for n, c in enumerate(LETTERS):
            code[ord(c)] = code[ord(c.upper())] = n
        for batch in batches:
            for text in batch.column("text").to_pylist():
                states = code[np.frombuffer(f" {text or ''} ".encode(), np.uint8)]
                total += np.bincount(states[:-1] * size + states[1:], minlength=size * size)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": at, "n": total[at]})

    counts = np.zeros(size * size)
    pairs = docs.select("text").mapInArrow(run, "pair bigint, n bigint")
    for row in pairs.groupBy("pair").agg(F.sum("n").alias("n")).collect():  # 729 rows at most
        counts[row.pair] = row.n
    return counts.reshape(size, size)


class Restorer:
    """Most likely plain words for disguised ones under a letter model."""

    def __init__(self, counts: np.ndarray):
        self.follows = np.log((counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True))

    @staticmethod
    def _channel(c: str) -> np.ndarray:
        """Log-probability that each letter, or none, was written as ``c``."""
        out = np.full(_EDGE + 2, -np.inf)
        if c in LETTERS:
            out[ord(c) - 97] = 0.0
        elif c in RESEMBLES:
            out[[ord(x) - 97 for x in RESEMBLES[c]]] = _RESEMBLING
            out[-1] = _NOISE
        elif c.isalpha():
            out[_EDGE] = 0.0
        else:
            out[-1] = _RESEMBLING  # a mark between letters is most likely noise
        return out

    def restore(self, words: list[str]) -> list[str]:
        """The best path of each word; all words advance together, character by character."""
        if not words:
            return []
        length, n = max(map(len, words)), len(words)
        seen = {c: k for k, c in enumerate(sorted(set("".join(words))))}
        channel = np.array([self._channel(c) for c in seen])
        chars = np.full((n, length), -1)
        for row, word in enumerate(words):
            chars[row, : len(word)] = [seen[c] for c in word]
        score = np.full((n, _EDGE + 1), -np.inf)
        score[:, _EDGE] = 0.0
        back = np.full((length, n, _EDGE + 1), -1, np.int8)
        for t in range(length):
            on = np.flatnonzero(chars[:, t] >= 0)
            c = chars[on, t]
            step = score[on, :, None] + self.follows
            before = step.argmax(axis=1)
            emitted = np.take_along_axis(step, before[:, None], axis=1)[:, 0] + channel[c, :-1]
            skip = channel[c, -1]
            if t:
                skip = np.where(c == chars[on, t - 1], np.maximum(skip, _REPEAT), skip)
            skipped = score[on] + skip[:, None]
            back[t, on] = np.where(emitted >= skipped, before, -1)
            score[on] = np.maximum(emitted, skipped)
        out = []
        for row, state in enumerate(score.argmax(axis=1).tolist()):
            letters = []
            for t in range(len(words[row]) - 1, -1, -1):
                before = int(back[t, row, state])
                if before >= 0:
                    letters.append(LETTERS[state] if state < _EDGE else "?")
                    state = before
            out.append("".join(reversed(letters)))
        return out


class Vocabulary:
    """Plain words of texts; words seen before are looked up."""

    def __init__(self, restorer: Restorer, known: dict[str, int] | None = None, max_words: int = 400_000):
        self.restorer, self.known, self.max_words = restorer, known, max_words
        self.memo: dict[str, object] = {}

    def words(self, texts: list[str | None]) -> list[set]:
        """The distinct restored words and word beginnings of each text, or their numbers in ``known``."""
        tokens = []
        for text in texts:
            low = (text or "").lower()
            own = set(low.split())
            own.update(re.sub(r"[ .\-_*]", "", m[0]) for m in _SPACED.finditer(low))
            tokens.append(own)
        if len(self.memo) > self.max_words:
            self.memo.clear()
        memo, odd = self.memo, []
        for token in set().union(*tokens) - memo.keys():
            plain = token.strip(_OUTER).rstrip("!")
            if len(plain) <= 40 and _DISGUISED.search(plain):
                odd.append((token, plain))
            else:
                memo[token] = self._value(plain)
        odd.sort(key=lambda x: len(x[1]))
        for at in range(0, len(odd), 1000):
            part = odd[at : at + 1000]
            for (token, _), word in zip(part, self.restorer.restore([p for _, p in part]), strict=True):
                memo[token] = self._value(word)
        return [set().union(*({memo[t] for t in own} - {None})) for own in tokens]

    def _value(self, word: str) -> tuple | None:
        features = (word, f"{word[:4]}*") if len(word) > 4 else (word,)
        if self.known is not None:
            features = tuple(self.known[f] for f in features if f in self.known)
        return features or None


@dataclass
class ToxicityModel:
    """Letter model and word weights; everything that scoring needs."""

    letters: np.ndarray
    known: dict[str, int]
    weights: np.ndarray
    bias: float


def train(
    docs: DataFrame, labels: DataFrame, max_docs: int = 20_000, max_features: int = 400, min_docs: int = 5
) -> ToxicityModel:
    """Fit word weights to ``labels`` (``doc_id``, ``toxic``); letters are counted over all ``docs``.

    At most about ``max_docs`` labelled documents are used, picked by a hash of their id. A
    label that is missing or belongs to no document is left out; repeated labels count once.
    Without both kinds of label every text gets the same score.
    """
    letters = letter_counts(docs)
    labels = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_docs / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = docs.select("doc_id", "text").join(picked, "doc_id").select("toxic", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(Restorer(letters))
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                words = [sorted(own) for own in vocabulary.words(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic").cast(pa.int64()), pa.array(words, pa.list_(pa.string()))], names=["toxic", "words"]
                )

    # One row of distinct words per sampled document; only words of several documents go on.
    rows = sample.mapInArrow(run, "toxic bigint, words array<string>").withColumn(
        "row", F.monotonically_increasing_id()
    ).persist()
    size, positive = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < positive < size:
        rows.unpersist()
        return ToxicityModel(letters, {}, np.zeros(0), 0.0 if not size else (4.0 if positive else -4.0))
    words = rows.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")
    )
    rate = positive / size
    surprise = F.abs(F.col("toxic") - F.col("n") * rate) / F.sqrt(F.col("n") * F.lit(rate * (1 - rate)))
    telling = words.where(F.col("n") >= min_docs).orderBy(surprise.desc(), "word").limit(max_features)
    known = {r.word: n for n, r in enumerate(telling.collect())}
    kept = rows.select("row", "toxic", F.array_intersect("words", F.array(*map(F.lit, known))).alias("words")) if known else rows
    counts = Counter((r.toxic, tuple(sorted(known[w] for w in r.words if w in known))) for r in kept.collect())
    rows.unpersist()
    x = np.zeros((len(counts), len(known)))
    for n, (_, own) in enumerate(counts):
        x[n, list(own)] = 1.0
    weights, bias = fit_logistic(x, np.array([t for t, _ in counts], float), np.array([*counts.values()], float))
    return ToxicityModel(letters, known, weights, bias)


def fit_logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray, penalty: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights and bias of a penalised logistic regression, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (n * p * (1 - p))) @ x + np.diag(ridge), x.T @ (n * (y - p)) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1; higher means that a toxic label is likelier.

    Only the text is looked at. A missing or empty text gets the score of a text without any
    telling word. A column named ``score`` is replaced; all rows and other columns stay.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m = shared.value
        vocabulary = Vocabulary(Restorer(m.letters), m.known)
        for texts in batches:
            out = []
            for at in range(0, len(texts), 200):
                for own in vocabulary.words(texts.iloc[at : at + 200].tolist()):
                    out.append(m.bias + m.weights[list(own)].sum())
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(out, float), -30, 30))))

    return docs.withColumn("score", score("text"))
