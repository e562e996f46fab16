import zlib

from tripstar.llm.sharding import longest_first, shard_documents


def test_the_longest_goes_first_to_the_least_loaded():
    placed = longest_first([(3, "a"), (5, "b"), (4, "c"), (1, "d")], 2)
    assert placed == {"b": 0, "c": 1, "a": 1, "d": 0}


def test_shards_are_even_and_keep_equal_texts_together(documents):
    rows = [(1, None), (2, ""), (None, "x")] + [(n, "copy of one text") for n in range(100, 160)]
    rows += [(n, f"é{n} " * (n % 50)) for n in range(1000, 3000)] + [(1000, "again")]
    out = shard_documents(documents(rows), shards=4, bundles=256, slot_chunks=3).collect()
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in out) == sorted(
        (i or 0, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows
    )
    loads, slots, shard_of = [0] * 4, [[] for _ in range(4)], {}
    for r in out:
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
        assert shard_of.setdefault(r.text_crc32, r.shard) == r.shard
    assert max(loads) - min(loads) < 0.02 * sum(loads) / 4
    assert all(sorted(s) == list(range(len(s))) for s in slots)


def test_no_documents_fill_no_shard(documents):
    assert shard_documents(documents([])).collect() == []
