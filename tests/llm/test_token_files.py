import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tripstar.llm.token_files import Frequencies, Mixture, decode_ids, encode_ids, read_token_files, write_token_files
from tripstar.llm.tokens import worker_encoder
from tripstar.session import new_scratch_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(max_examples=30, deadline=None)
@given(st.integers(1, 10_000), st.integers(0, 31), st.integers(0, 9))
def test_ids_come_back_from_their_blocks(size, bits, seed):
    ids = (np.random.default_rng(seed).geometric(0.1, size) << bits).astype(np.uint32)
    coded = encode_ids(ids)
    assert np.array_equal(decode_ids(size, *coded.values()), ids)


def test_coded_ids_take_hardly_more_room_than_their_frequencies_ask_for():
    ids = np.random.default_rng(3).integers(0, 1024, 40_960).astype(np.uint32)
    shares = np.bincount(ids) / ids.size
    assert len(encode_ids(ids)["words"]) * 8 < -(shares * np.log2(shares)).sum() * ids.size * 1.005


def test_a_damaged_block_is_noticed():
    coded = encode_ids(np.arange(6000, dtype=np.uint32) % 700)
    words = bytearray(coded["words"])
    words[1000] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        decode_ids(6000, *(coded | {"words": bytes(words)}).values())


@pytest.mark.parametrize("at", range(0, 1200, 100))
def test_damage_anywhere_is_noticed(at):
    coded = encode_ids((np.random.default_rng(at).geometric(0.02, 9000)).astype(np.uint32))
    words = bytearray(coded["words"])
    words[at : at + 4] = b"\xff\xff\xff\xff"
    with pytest.raises(ValueError, match="damaged"):
        decode_ids(9000, *(coded | {"words": bytes(words)}).values())


def test_every_id_keeps_a_share_however_sure_both_predictions_are():
    model = Mixture(3, Frequencies(np.arange(60_000), np.r_[1_200_000, np.ones(59_999, np.int64)]))
    for odds in (0, 1 << 23, (1 << 24) - 32, 1 << 24):
        model.hit[:] = odds
        room_two, room_one = model.predict(3)
        assert ((1 << 24) - room_two.astype(int) - room_one.astype(int) >= 1 << 18).all()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_names_of_added_tokens_keep_their_ids(name):
    encoder = worker_encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    for added in [t.content for t in library.get_added_tokens_decoder().values()]:
        for text in (f"ab {added} cd", f"ab{added}{added} ", f"{added[:-1]} {added[-1]}"):
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text("ab'sé \n\t\x1c!1  Σ,-", max_size=40))
def test_word_by_word_ids_equal_those_of_the_whole_text(text):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = worker_encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole


def test_documents_are_read_back_in_order(spark, documents):
    rows = [(5, "five five"), (1, None), (3, ""), (None, "none"), (9, "word " * 9000), (5, "five five"), (-2, "é\n\n x")]
    path = new_scratch_dir(spark, "test-token-files")
    write_token_files(documents(rows), path, TOKENIZER, end_id=2)
    encode, start = Tokenizer.from_file(TOKENIZER).encode, 0
    out = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert len(out) == len(rows)
    for r, (doc_id, text) in zip(out, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = [*encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)


def test_no_documents_make_readable_files(spark, documents):
    path = new_scratch_dir(spark, "test-token-files")
    write_token_files(documents([]), path, TOKENIZER)
    assert read_token_files(spark, path).collect() == []
