import os
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tripstar.llm.packing import pack_documents, pack_lengths

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**6), max_size=30))
def test_templates_hold_every_length_within_the_capacity(histogram):
    held = Counter()
    for lengths, repeat in pack_lengths(histogram, 64):
        assert repeat > 0 and sum(s * k for s, k in lengths.items()) <= 64
        for length, each in lengths.items():
            held[length] += each * repeat
    assert held == Counter(histogram)


def test_natural_lengths_come_close_to_the_least_number_of_sequences():
    rng = np.random.default_rng(1)
    lengths = np.minimum(4096, rng.lognormal(6.5, 1.1, 20_000).astype(int) + 1)
    used = sum(n for _, n in pack_lengths(Counter(lengths.tolist()), 4096))
    assert used <= 1.002 * lengths.sum() / 4096 + 1


def test_documents_are_placed_whole_and_without_gaps(spark, documents):
    rows = [(1, "one two three"), (2, None), (3, ""), (4, "word " * 100), (4, "word " * 100), (None, "a b")]
    rows += [(n, "some text " * (n % 7)) for n in range(10, 60)]
    capacity = 32
    out = pack_documents(documents(rows), TOKENIZER, end_id=1, capacity=capacity).collect()
    encode = Tokenizer.from_file(TOKENIZER).encode
    expected = Counter()
    for doc_id, text in rows:
        ids = [*encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), capacity)):
            part = np.array(ids[at : at + capacity], "<u4")
            expected[doc_id, piece, at, part.size, zlib.crc32(part.tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in out) == expected
    by_sequence = {}
    for r in out:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity


def test_no_documents_need_no_sequences(documents):
    assert pack_documents(documents([]), TOKENIZER).collect() == []
