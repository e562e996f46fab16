"""Web archives of pages: WARC records, each compressed on its own with a shared dictionary.

Pages of one site look alike, but a record compressed on its own cannot refer to its neighbours.
So a Zstandard dictionary is built from archived records first. Every file starts with it, in a
skippable frame, followed by one frame per record; any record can be read from its file alone.

Spark's text writer and reader carry the frames, with an empty skippable frame as the "line
separator". Files are therefore committed, retried and split as any other output of Spark, on every
file system it reaches, and stay valid Zstandard streams.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.common import stored

DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
SEPARATOR = b"\x50\x2a\x4d\x18\0\0\0\0"  # a skippable frame without content
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string,"
    " payload_bytes bigint, payload binary"
)
_PORTION = 8 << 20  # bytes handed to Spark at once


# ---- records ------------------------------------------------------------------------------

def record_id(page_id: int | None) -> str:
    """The page's record id: a custom UUID that spells its number out."""
    if page_id is None:
        return "urn:uuid:00000000-0000-8000-8000-100000000000"
    digits = f"{page_id & (1 << 64) - 1:016x}"
    return f"urn:uuid:{digits[:8]}-{digits[8:12]}-8000-8000-00000000{digits[12:]}"


def page_of(name: str) -> int | None:
    """The page number that a record id spells out."""
    digits = name.removeprefix("urn:uuid:").replace("-", "")
    if digits[20] == "1":
        return None
    number = int(digits[:12] + digits[28:], 16)
    return number - (1 << 64) if number >> 63 else number


def make_record(
    page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str
) -> bytes:
    """A ``response`` record, or a ``revisit`` without payload where ``refers_to`` names its response."""
    name = record_id(page_id)
    target = name if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c.group()), url)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Target-URI: {target}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <{record_id(refers_to)}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The record's values in the order of ``RECORDS``; raises ``ValueError`` if its payload is damaged."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http).group(1))
    name, digest = fields["WARC-Record-ID"][1:-1], fields["WARC-Payload-Digest"].removeprefix("sha256:")
    url = None if fields["WARC-Target-URI"] == name else fields["WARC-Target-URI"]
    refers_to = fields.get("WARC-Refers-To")
    if refers_to is not None:
        return page_of(name), url, "revisit", page_of(refers_to[1:-1]), digest, size, None
    if len(payload) != size or hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {name}")
    return page_of(name), url, "response", None, digest, size, payload


# ---- compression --------------------------------------------------------------------------

def build_dictionary(records: list[bytes], size: int = 1 << 16) -> bytes:
    """A dictionary of up to ``size`` bytes; with too few records to train on, their own bytes."""
    usable = [r for r in records if SEPARATOR not in r]
    try:
        return zstandard.train_dictionary(size, usable, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"".join(usable)[-size:] or b"WARC/1.1\r\n"


def compress_record(record: bytes, compressor: zstandard.ZstdCompressor) -> bytes:
    """One frame that never holds the separator."""
    frame = compressor.compress(record)
    if SEPARATOR not in frame:
        return frame
    # The record holds these bytes itself and they were stored as they are: end a block inside each.
    packer, middle = compressor.compressobj(), len(SEPARATOR) // 2
    head, tail = SEPARATOR[:middle], SEPARATOR[middle:]
    first, *others = record.split(SEPARATOR)
    out = packer.compress(first)
    for part in others:
        out += packer.compress(head) + packer.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK) + packer.compress(tail + part)
    return out + packer.flush()


# ---- writing ------------------------------------------------------------------------------

def _first_copies(facts: DataFrame, share: float = 0.001) -> tuple[DataFrame, DataFrame]:
    """Payloads held by several pages with the least page_id of each: the very common ones, and the rest.

    At most ``1 / share`` payloads can be very common, so that table is small at any size of input.
    """
    copies = stored(
        facts.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1 and first_id is not null"), "page-copies",
    )
    common = F.col("copies") > F.lit(facts.count() * share)
    return copies.where(common).drop("copies"), copies.where(~common).drop("copies")


def write_warc(
    pages: DataFrame, path: str, least_bytes: int = 100, samples: int = 1000, sample_bytes: int = 1 << 14,
    date: dt.datetime | None = None,
) -> None:
    """Archive every row of ``pages`` (page_id, url, html) in files under the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the least page_id is
    stored as a response and the others as revisits of it. A missing html is an empty payload. Pages
    without an id are archived too, but nothing refers to them. Repeated rows are archived as often as
    they stand. Blanks and control characters in a url are percent-encoded. An empty table gives a
    folder without archives; other columns are ignored.

    The dictionary is built from about ``samples`` pages chosen by the hash of their id, up to
    ``sample_bytes`` characters of each. It only affects how small the files get.
    """
    when = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload.cast("binary"), 256).alias("digest"))
    # One pass over the pages finds what is stored twice and picks the sample.
    chosen = F.pmod(F.xxhash64("page_id"), F.lit(1 << 32)) < F.lit(int((1 << 32) * min(1.0, samples / max(pages.count(), 1))))
    facts = stored(rows.select(
        "page_id", "digest", (F.octet_length("html") >= least_bytes).alias("long"),
        F.when(chosen, F.struct("url", F.substring("html", 1, sample_bytes).alias("html"))).alias("sample"),
    ), "page-facts")
    sample = facts.where("sample is not null").select("page_id", "digest", "sample.*").limit(2 * samples).collect()
    dictionary = build_dictionary(
        [make_record(r.page_id, r.url, r.html.encode(), r.digest, None, when) for r in sorted(sample, key=lambda r: r.digest)]
    )

    common, others = _first_copies(facts.where("long").select("page_id", "digest"))
    common = common.withColumnRenamed("first_id", "common_id")
    rows = rows.join(F.broadcast(common), "digest", "left")
    # Rows already answered get a key that meets nothing and is spread over all tasks.
    key = F.when(F.col("common_id").isNull(), F.col("digest")).otherwise(F.concat(F.lit("page "), F.coalesce("page_id", F.lit(0))))
    others = others.withColumnRenamed("digest", "key")
    first = F.coalesce("common_id", "first_id")
    answered = rows.withColumn("key", key).join(others, "key", "left").select(
        "page_id", "url", "html", "digest", F.when(~F.col("page_id").eqNullSafe(first), first).alias("refers_to")
    )
    frames = answered.mapInArrow(_compressing(dictionary, when), "frame binary")
    frames.select(F.col("frame").cast("string").alias("value")).write.option("lineSep", SEPARATOR.decode()).text(path)


def _compressing(dictionary: bytes, date: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary)
        shared.precompute_compress(level=3)
        compressor = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True)
        frames, size = [DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary], 0
        for batch in batches:
            ids, urls, texts, digests, refers = batch.columns
            for row in zip(ids, urls, texts.cast(pa.binary()), digests, refers, strict=True):
                page_id, url, payload, digest, refers_to = (v.as_py() for v in row)
                frames.append(compress_record(make_record(page_id, url, payload, digest, refers_to, date), compressor))
                size += len(frames[-1])
                if size > _PORTION:
                    yield pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})
                    frames, size = [], 0
        if size or len(frames) > 1:
            yield pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})

    return run


# ---- reading ------------------------------------------------------------------------------

def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of one ``write_warc`` call, with the columns of ``RECORDS``.

    Payloads are checked against their digests; a damaged record fails the read. Revisits have the
    size and digest of their response's payload, but no payload. Without ``payloads`` they are checked
    but not returned.
    """
    frames = spark.read.option("lineSep", SEPARATOR.decode()).text(path).select(F.col("value").cast("binary").alias("frame"))
    is_dictionary = F.substring("frame", 1, 4) == F.lit(DICTIONARY_MAGIC)
    first = frames.where(is_dictionary).first()
    if first is None:
        return spark.createDataFrame([], RECORDS)
    dictionary = bytes(first.frame[8:])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        names = [c.split()[0] for c in RECORDS.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)

        rows, size = [], 0
        for batch in batches:
            for frame in batch.column("frame"):
                values = parse_record(decompressor.decompressobj().decompress(frame.as_buffer()))
                rows.append(values if payloads else (*values[:-1], None))
                size += len(rows[-1][-1] or b"") + 200
                if size > _PORTION:
                    yield table(rows)
                    rows, size = [], 0
        if rows:
            yield table(rows)

    return frames.where(~is_dictionary).mapInArrow(run, RECORDS)
