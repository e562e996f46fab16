import random

import numpy as np
import pytest

from tripstar.llm.line_dedup import PerfectHash, drop_repeated_lines

SHARED = ["  A line that a good many of the documents Share, 1", "Éa second line of the kind that many hold, twice\t"]


def expected(rows):
    def key(line):
        line = line.strip(" \t\n\v\f\r")
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line)

    holders = {}
    for n, (doc_id, text) in enumerate(rows):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), {})[n] = doc_id
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [
            x for x in lines
            if len(key(x)) < 40 or len(holders[key(x)]) < 5 or doc_id == max(holders[key(x)].values())
        ]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


@pytest.mark.parametrize("max_index_bytes", [1 << 26, 0])
def test_repeated_lines_stay_in_the_last_document_only(documents, max_index_bytes):
    rng = random.Random(3)
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, "short\nshort")]
    rows += [(n, "short\n") for n in range(5, 12)]
    for n in range(20, 60):
        own = [f"a line of document {n} that no other document has in it"]
        lines = own + rng.choices([*SHARED, SHARED[0].upper(), "", SHARED[1].strip()], k=3)
        rng.shuffle(lines)
        rows.append((n, "\n".join(lines)))
    rows += [(70, "four documents share this line, which is one too few"), (71, rows[-1][1])]
    out = drop_repeated_lines(documents(rows), max_index_bytes=max_index_bytes, shard_lines=1)
    assert out.columns == ["doc_id", "text", "source", "n_lines", "n_dropped"]
    assert sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in out.collect()) == expected(rows)


def test_an_empty_table_and_clashing_columns(documents):
    assert drop_repeated_lines(documents([])).collect() == []
    out = drop_repeated_lines(documents([(1, "x")]).withColumnRenamed("source", "n_lines"))
    assert [tuple(r) for r in out.collect()] == [(1, "x", 1, 0)]


def test_the_perfect_hash_numbers_its_keys_without_gaps():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**63, 50_000).astype(np.uint64))
    phash = PerfectHash.build(keys)
    assert np.array_equal(np.sort(phash.number(keys)), np.arange(keys.size))
    assert phash.bits.size * 64 < 5 * keys.size
