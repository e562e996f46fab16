"""Prepare a corpus for training: filter, deduplicate, decontaminate and pack its documents.

Each stage is a function of ``(spark, docs, folder)``; ``folder`` holds the tables ``labels`` and
``benchmark`` beside ``documents``. A stage gets what the one before it kept. All but the last
return the columns of ``docs``, whatever these are named.

Every row counts as a document of its own: a row without a doc_id, or with one that others share, is kept
or dropped for its own text. Of repeated rows, one passes the near-duplicate stage. A missing text
counts as empty; it is never toxic, repeated or leaked. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.common import stored
from tripstar.llm.decontamination import find_leaks
from tripstar.llm.jobs import tokenizer_file
from tripstar.llm.line_dedup import drop_repeated_lines
from tripstar.llm.near_duplicates import near_duplicates
from tripstar.llm.packing import pack_documents
from tripstar.llm.toxicity import score_toxicity, train


def _set_aside(docs: DataFrame, doc_id) -> DataFrame:
    """``doc_id`` and ``text`` alone, with all other values packed away where no operator touches them."""
    others = F.struct(*[c for c in docs.columns if c != "text"])
    return docs.select(doc_id.alias("doc_id"), "text", others.alias("others"))


def _unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in columns])


def _numbered(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` set aside under a number of its own per row, written so that numbers never change."""
    return stored(_set_aside(docs, F.monotonically_increasing_id()), name)


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose toxicity score is 0.3 or more."""
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = score_toxicity(_set_aside(docs, F.col("doc_id")), model)
    return _unpacked(scored.where(F.col("score") < 0.3), docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that many documents share; a document that loses all its text goes."""
    thinned = drop_repeated_lines(_set_aside(docs, F.col("doc_id"))).where("n_dropped = 0 or text <> ''")
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("others.n_chars"))
        thinned = thinned.withColumn("others", F.col("others").withField("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)))
    return _unpacked(thinned, docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    rows = _numbered(docs, "rows-to-compare")
    dropped = near_duplicates(rows).where("not kept").select("doc_id")
    return _unpacked(rows.join(dropped, "doc_id", "left_anti"), docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    rows = _numbered(docs, "rows-to-search")
    leaks = find_leaks(rows, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _unpacked(rows.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti"), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every remaining document's tokens in sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", drop_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes its result for the next one to read."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
