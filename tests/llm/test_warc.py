import glob
import hashlib

import pytest
import zstandard

from tripstar.llm.warc import (
    DICTIONARY_MAGIC, SEPARATOR, build_dictionary, compress_record, make_record, page_of, parse_record, read_warc,
    record_id, write_warc,
)
from tripstar.session import new_scratch_dir

ROWS = "page_id bigint, url string, html string, digest string"


def _written(spark, rows):
    path = new_scratch_dir(spark, "warc-test")
    write_warc(spark.createDataFrame([(*r, "own") for r in rows], ROWS).repartition(3), path)
    return path


def test_pages_come_back_whole_and_copies_refer_to_the_first(spark):
    copied, short = "<p>the same page</p>" * 8, "<p>short</p>"
    rows = [(n, f"https://a.example/{n}", f"<html><body>page {n} {'é' * (n % 70)}</body></html>") for n in range(300)]
    rows += [(n, None, copied) for n in range(1000, 1200)] + [(n, "u", short) for n in (2000, 2001)]
    rows += [(-5, "x y\r\nz", copied + "!"), (-4, "", copied + "!"), (3000, "n", None), (3001, "n", ""), (None, "n", copied)]
    rows += [(4000, "long", "<td>" * 700_000), (4001, "odd", "a" + SEPARATOR.decode() * 3 + "\0\n\r\n\r\n")]
    rows += [(1000, None, copied)]  # a repeated row
    out = read_warc(spark, _written(spark, rows)).collect()
    first = {}
    for i, _, html in rows:
        if i is not None and len((html or "").encode()) >= 100:
            first[html] = min(i, first.get(html, i))
    want = []
    for i, url, html in rows:
        payload = (html or "").encode()
        refers = first.get(html) if first.get(html) != i else None
        url = {"x y\r\nz": "x%20y%0D%0Az"}.get(url, url)
        want.append((i, url, "response" if refers is None else "revisit", refers, hashlib.sha256(payload).hexdigest(),
                     len(payload), payload if refers is None else None))
    assert sorted(map(repr, map(tuple, out))) == sorted(map(repr, want))


def test_files_are_plain_zstandard_streams_led_by_their_dictionary(spark):
    path = _written(spark, [(n, "u", f"<html>{n}</html>" * 20) for n in range(50)])
    files = glob.glob(path.removeprefix("file:") + "/part-*")
    found = 0
    for name in files:
        data = open(name, "rb").read()
        assert data[:4] == DICTIONARY_MAGIC
        size = int.from_bytes(data[4:8], "little")
        shared = zstandard.ZstdCompressionDict(data[8 : 8 + size])
        reader = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(data[8 + size :], read_across_frames=True)
        found += reader.read().count(b"WARC/1.1\r\nWARC-Type: response")
    assert found == 50


def test_records_of_pages_without_much_in_common():
    for page_id in (0, 7, -1, -(1 << 63), (1 << 63) - 1, None):
        assert page_of(record_id(page_id)) == page_id
    record = make_record(1, "u", SEPARATOR * 5, hashlib.sha256(SEPARATOR * 5).hexdigest(), None, "2024-01-01T00:00:00Z")
    shared = zstandard.ZstdCompressionDict(build_dictionary([record]))
    frame = compress_record(record, zstandard.ZstdCompressor(dict_data=shared))
    assert SEPARATOR not in frame
    back = zstandard.ZstdDecompressor(dict_data=shared).decompressobj().decompress(frame)
    assert back == record and parse_record(back)[-1] == SEPARATOR * 5
    with pytest.raises(ValueError, match="damaged"):
        parse_record(record.replace(SEPARATOR, SEPARATOR[::-1], 1))


def test_a_dictionary_makes_small_records_smaller():
    # Made-up pages that share their frame.
    pages = [make_record(n, f"https://a.example/{n}", b"<nav>home about</nav>" + bytes(str(n * 7919), "ascii"), "0" * 64, None, "d")
             for n in range(400)]
    shared = zstandard.ZstdCompressionDict(build_dictionary(pages[:200], 4096))
    with_it = sum(len(compress_record(p, zstandard.ZstdCompressor(dict_data=shared))) for p in pages[200:])
    assert with_it < sum(len(zstandard.ZstdCompressor().compress(p)) for p in pages[200:]) / 2


def test_no_pages_give_no_archives(spark):
    assert read_warc(spark, _written(spark, [])).collect() == []
