import random

import numpy as np
import pytest

from tripstar.llm.components import connected_components
from tripstar.llm.near_duplicates import LEAST, likely, near_duplicates


def by_definition(rows, words, percent):
    sets = []
    for _, text in rows:
        own = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(own[n : n + words]) for n in range(max(1, len(own) - words + 1))} if own else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    least = {g: min(r[0] for r, x in zip(rows, group, strict=True) if x == g) for g in group}
    return sorted((r[0], len(s), least[g], r[0] == least[g]) for r, s, g in zip(rows, sets, group, strict=True))


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_groups_match_those_of_a_full_comparison(documents, words, percent):
    rng = random.Random(words)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]

    def edited(own, edits):
        own = list(own)
        for _ in range(edits):
            at = rng.randrange(max(1, len(own)))
            own[at : at + 1] = rng.choice([[], [rng.choice(vocabulary)], [*own[at : at + 1], "more"]])
        return own

    texts = []
    for copies in [1] * 60 + [2] * 40 + [4] * 10 + [150]:
        own = rng.choices(vocabulary, k=rng.choice([2, 8, 60, 200]) if copies < 9 else 200)
        texts += [edited(own, rng.choice([0, 1, 2, 5])) for _ in range(copies)]
    rows = [(n, rng.choice([" ", "\n"]).join(t).upper() if n % 9 == 0 else " ".join(t)) for n, t in enumerate(texts, 10)]
    rows += [(1, None), (2, ""), (3, " \n"), (4, "word"), (5, "Word"), (6, "a b"), (7, "a b")]
    rows += [(n, "the same text again and again and again") for n in range(1000, 1100)]
    rng.shuffle(rows)
    out = near_duplicates(documents(rows), words=words, percent=percent, small=16, depth=4)
    found, expected = sorted(map(tuple, out.collect())), by_definition(rows, words, percent)
    assert [r[:2] for r in found] == [r[:2] for r in expected]
    # Links are certain, but one at the very threshold may be missed.
    assert all(f[2] >= e[2] for f, e in zip(found, expected, strict=True))
    assert sum(f != e for f, e in zip(found, expected, strict=True)) <= 0.005 * len(rows)


def test_copies_that_are_only_similar_to_their_original_form_one_group(documents):
    rng = random.Random(7)
    original = [f"w{n}" for n in range(500)]
    rows = [(5000, " ".join(original))]
    for n in range(3000):
        own = list(original)
        for at in range(8):
            own[rng.randrange(56) + 62 * at] = f"x{rng.randrange(10**9)}"
        rows.append((n, " ".join(own)))
    out = near_duplicates(documents(rows)).collect()
    assert len(out) == 3001
    # A link near the threshold may be missed.
    assert sum(r.kept for r in out) <= 0.005 * len(rows)


def test_least_hashes_settle_small_sets_exactly_and_keep_large_similar_ones():
    rng = np.random.default_rng(3)

    def other(own, shared):
        """A set as large as ``own`` that shares so many of its hashes."""
        fresh = rng.integers(0, 2**64, own.size - shared, dtype=np.uint64)
        return np.unique(np.r_[rng.choice(own, shared, replace=False), fresh])

    small = np.unique(rng.integers(0, 2**64, 185, dtype=np.uint64))
    # 170 of 200 are 85 percent, 169 of 201 are not.
    assert likely(small, [other(small, 170), other(small, 169), small], 85).tolist() == [True, False, True]
    large = np.unique(rng.integers(0, 2**64, 18_500, dtype=np.uint64))
    near, far = ([other(large, n)[:LEAST] for _ in range(50)] for n in (17_000, 14_500))
    assert likely(large[:LEAST], near, 85).all() and not likely(large[:LEAST], far, 85).any()
    assert not likely(small, [large[:LEAST]], 85).any()


def test_rows_without_an_id_and_empty_tables(documents):
    out = near_duplicates(documents([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (None, None)]))
    assert sorted(map(tuple, out.collect()), key=str) == [(3, 2, 3, True), (3, 2, 3, True), (None, 0, None, True), (None, 2, 3, False)]
    assert near_duplicates(documents([])).collect() == []


def test_long_chains_are_one_component(spark):
    links = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 130)] + [(7, 7)]
    out = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert dict(map(tuple, out)) == {n: 0 for n in range(61)} | {n: 100 for n in range(100, 130)}
    assert len(out) == 91
