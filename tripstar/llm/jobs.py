"""Jobs over a folder of tables: each applies one operator to a whole table.

Every job takes ``(spark, folder)``, where the folder holds ``documents.parquet`` (``doc_id``,
``text``, ...), ``embeddings.parquet`` (``vec_id``, ``embedding``), ``benchmark.parquet``
(``item_id``, ``text``) and ``labels.parquet`` (``doc_id``, ``toxic``). Tokenizer files are
found in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.clustering import cluster_vectors, with_inertia
from tripstar.llm.common import map_rows
from tripstar.llm.decontamination import find_leaks
from tripstar.llm.line_dedup import drop_repeated_lines
from tripstar.llm.near_duplicates import near_duplicates
from tripstar.llm.packing import pack_documents
from tripstar.llm.personal_data import KINDS, find_personal_data
from tripstar.llm.phrases import collocations
from tripstar.llm.repeated_passages import cut_repeats
from tripstar.llm.sharding import shard_documents
from tripstar.llm.token_files import read_token_files, write_token_files
from tripstar.llm.toxicity import score_toxicity, train
from tripstar.llm.vector_search import top_matches
from tripstar.llm.warc import read_warc, write_warc
from tripstar.session import new_scratch_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, with counts and a digest of the plain ones."""
    found = find_personal_data(_table(spark, folder, "documents"))

    def joined(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    order = F.create_map(*(F.lit(x) for n, k in enumerate(KINDS) for x in (k, n)))
    every = F.array_sort(F.transform(
        F.concat("plain", "disguised"),
        lambda s: F.struct(order[s.kind].alias("nth"), s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind")),
    ))
    kinds = F.transform("plain", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(F.encode(joined(F.col("plain")), "UTF-8"), 256).alias("base_sha256"),
        joined(every).alias("spans"), F.size("disguised").cast("bigint").alias("n_disguised"),
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files and describe what reads back from them."""
    path = new_scratch_dir(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))

    def digest():
        return lambda doc_id, start, ids: [(doc_id, start, len(ids) // 4, zlib.crc32(ids))]

    return map_rows(
        read_token_files(spark, path), digest, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def passages_cut(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to passages of 400 bytes that occur again, and a digest of the rest."""
    cut = cut_repeats(_table(spark, folder, "documents"), length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold benchmark items, up to 8 % of an item's characters changed."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score of every document; a quarter of the ids is never learnt from."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train(docs, _table(spark, folder, "labels").where(~held_out))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector, by inner product of 1/256 steps."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return top_matches(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5, scale=256)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of the vectors of 64 components, after three rounds, with their inertia."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return with_inertia(cluster_vectors(vectors, k=16, rounds=3, dims=64, scale=64))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as compressed web archives and describe the records that read back from them."""
    path = new_scratch_dir(spark, "archives")
    write_warc(_table(spark, folder, "pages"), path, least_bytes=100)
    return read_warc(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most beyond chance."""
    return collocations(_table(spark, folder, "documents"), least=100, longest=5, covered=100, best=2000)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, by three-word shingles shared to 85 %."""
    return near_duplicates(_table(spark, folder, "documents"), words=3, percent=85)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes with equal texts side by side."""
    placed = shard_documents(_table(spark, folder, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to repeats elsewhere, and a digest of what is left."""
    thinned = drop_repeated_lines(_table(spark, folder, "documents"))
    return thinned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
