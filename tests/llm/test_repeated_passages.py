import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from tripstar.llm.repeated_passages import cut_repeats, start_blocks


def by_definition(rows, length):
    data = [(t or "").encode() for _, t in rows]
    times = Counter(d[s : s + length] for d in data for s in range(len(d) - length + 1))
    for (doc_id, _), d in zip(rows, data, strict=True):
        gone = [False] * len(d)
        for s in range(len(d) - length + 1):
            if times[d[s : s + length]] > 1:
                gone[s : s + length] = [True] * length
        spans = sum(g and not (n and gone[n - 1]) for n, g in enumerate(gone))
        yield doc_id, bytes(b for b, g in zip(d, gone, strict=True) if not g), len(d), sum(gone), spans


@pytest.mark.parametrize("length", [400, 120])
def test_cuts_equal_a_count_of_all_strings(documents, length):
    rng = random.Random(length)

    def text(n):
        return "".join(rng.choices("abcdefgh é\n", k=n))

    shared = [text(n) for n in (length - 1, length, length + 1, 700, 2500)]
    rows = [(1, None), (2, ""), (3, "a" * 1000), (4, "ab" * 700), (5, "x" * (length - 1)), (6, "x" * (length - 1))]
    for n in range(10, 50):
        parts = [text(rng.choice([0, 5, 300])) for _ in range(3)]
        parts[1:1] = rng.sample(shared, 2)
        whole = list("".join(parts))
        for _ in range(rng.choice([0, 1, 4])):
            whole[rng.randrange(len(whole))] = rng.choice("XYZ")
        rows.append((n, "".join(whole)))
    rows += [(60, rows[-1][1]), (61, rows[-1][1]), rows[20], (62, text(900)), (None, shared[3])]
    out = cut_repeats(documents(rows), length=length).collect()
    result = [(r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in out]
    assert sorted(result, key=str) == sorted(by_definition(rows, length), key=str)


def test_no_documents_have_no_repeats(documents):
    assert cut_repeats(documents([])).collect() == []


@pytest.mark.parametrize("data", [b"a" * 3000, b"ab" * 200, bytes(random.Random(5).choices(b"abcdefgh \n", k=100_000))])
def test_every_start_lies_in_one_block_built_in_little_memory(data):
    start_blocks(data, 400)  # fills the table of powers, which all texts share
    tracemalloc.start()
    _, _, start, n = start_blocks(data, 400)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    order = np.argsort(start)
    assert np.array_equal(start[order], np.cumsum(n[order]) - n[order]) and n.sum() == len(data) - 399
    assert len(data) < 100_000 or peak < 36 * len(data)
