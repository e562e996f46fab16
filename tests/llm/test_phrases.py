import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tripstar.llm.phrases import collocations, count_chunks, cut_piece, pieces

ROWS = "lang string, text string, phrase string"


def counted_plainly(rows, longest=5):
    """All phrases of every text by language, word by word."""
    counts, sizes = {}, Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda c: c.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            own = counts.setdefault(lang or "und", Counter())
            sizes[lang or "und"] += len(words)
            for i in range(len(words)):
                for n in range(1, longest + 1):
                    if i + n <= len(words):
                        own[tuple(words[i : i + n])] += 1
    return counts, sizes


def expected(rows, least, longest, covered, best):
    out = []
    counts, sizes = counted_plainly(rows, longest)
    for lang, found in counts.items():
        n, scored = sizes[lang], []
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        hidden = set()
        for p, f in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    if 100 * f >= covered * found[p[i : i + size]]:
                        hidden.add(p[i : i + size])
        for p, a in frequent.items():
            if p not in hidden:
                score, k = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


def invented(seed, n):
    """Texts of a few words each, with phrases and whole passages that come again."""
    rng = random.Random(seed)
    words = ["the", "of", "New", "york", "é", "straße", "a", "b", "to ", "x1"]
    passage = " ".join(rng.choices(words, k=60))
    rows = []
    for i in range(n):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " the the "]) for _ in range(rng.randrange(40)))
        rows.append((rng.choice(["en", "de", None]), text + (passage if i % 3 == 0 else "")))
    return rows


@pytest.mark.parametrize("least, longest, covered, best", [(4, 5, 100, 2000), (10, 3, 80, 7)])
def test_phrases_equal_a_plain_count(spark, least, longest, covered, best):
    rows = invented(least, 300)
    rows += [("en", None), ("en", ""), ("en", "word " * 40_000), ("fr", "?!"), *[("en", "same text again and again")] * 30]
    docs = spark.createDataFrame([(*r, "own") for r in rows], ROWS)
    out = collocations(docs, least=least, longest=longest, covered=covered, best=best, every=3, bits=1 << 16)
    assert sorted(map(tuple, out.collect())) == expected(rows, least, longest, covered, best)


def test_chunks_share_words_but_no_phrase():
    rows = [("en", t) for _, t in invented(5, 200)]
    chunks = Counter(c for _, t in rows for p in pieces(t.encode()) for c in cut_piece(p, 4, 3) if c)
    assert any(c.endswith(b" ") for c in chunks)
    found = {}
    for _, phrases, times in count_chunks("en", pa.array(chunks), np.array(list(chunks.values())), 4, 1, 5, None):
        found.update(zip(phrases.to_pylist(), times.tolist(), strict=True))
    assert found == {" ".join(p).encode(): n for p, n in counted_plainly(rows)[0]["en"].items()}


def test_equal_passages_are_cut_alike():
    rng = random.Random(3)
    shared = " ".join(rng.choices("abcdefgh", k=400)).encode()
    one, other = cut_piece(b"x y z " + shared, 4, 8), cut_piece(b"quite another start of this " + shared, 4, 8)
    assert len(one) > 20 and one[-20:] == other[-20:] and one[0] != other[0]


def test_scores_beyond_64_bits_are_exact(spark):
    from tripstar.llm.phrases import _scored

    a, l, r, n = 3_000_000_000_007, 3_000_000_000_019, 4_000_000_000_037, 900_000_000_000_001
    table = spark.createDataFrame([("en", "x y", 2, a), ("en", "x", 1, l), ("en", "y", 1, r)], "lang string, phrase string, words int, times bigint")
    out = _scored(table, spark.createDataFrame([("en", n)], "lang string, n bigint")).first()
    assert out.score == 1000 * a * n // (l * r)


def test_no_texts_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], ROWS), bits=1 << 16).collect() == []
