"""Each stage of the corpus pipeline on a few documents, odd rows and clashing column names included.

All texts are made up for the test.
"""

import random

import pytest

from corpus_pipeline import STAGES, drop_benchmark_leaks, drop_lines, keep_one_of_each_group, reject_toxic, run
from tripstar.session import new_scratch_dir

ROWS = "doc_id bigint, text string, score string, n_lines int, others string, n_chars int"
RNG = random.Random(4)


def prose(n):
    return " ".join("".join(RNG.choices("abcdeimnorst", k=RNG.randrange(3, 9))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, f"row {n}", n, "own", None if t is None else len(t)) for n, (i, t) in enumerate(rows)], ROWS)


def texts(df):
    assert df.columns == [c.split()[0] for c in ROWS.split(", ")]
    rows = df.collect()
    assert all(r.score == f"row {r.n_lines}" and r.others == "own" for r in rows)
    return {r.n_lines: r.text for r in rows}


@pytest.fixture(scope="module")
def folder(spark):
    path = new_scratch_dir(spark, "pipeline-test")
    rows = [(n, prose(30) + (" vileword" if n % 4 == 0 else "")) for n in range(400)]
    table(spark, rows).write.parquet(f"{path}/documents.parquet")
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(40)), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_toxic_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert sorted(texts(reject_toxic(spark, docs, folder))) == [n for n in range(400) if n % 4]


def test_shared_lines_go_and_lengths_follow(spark, folder):
    line = prose(12)
    rows = [(n, f"own {n}\n{line}") for n in range(8)] + [(None, f"no id\n{line}"), (3, None), (4, "")]
    out = drop_lines(spark, table(spark, rows), folder)
    assert texts(out) == {**{n: f"own {n}" for n in range(7)}, 7: f"own 7\n{line}", 8: "no id", 9: "", 10: ""}
    assert {r.n_lines: r.n_chars for r in out.collect()}[0] == 5


def test_one_row_of_each_group_stays_whatever_its_id(spark, folder):
    one, other = prose(60), prose(60)
    rows = [(1, one), (None, one), (None, one), (1, one), (2, other), (2, prose(60)), (None, None), (5, ""), (6, other + " end")]
    kept = texts(keep_one_of_each_group(spark, table(spark, rows).coalesce(1), folder))
    assert {5, 6, 7} <= kept.keys() and len(kept) == 5
    assert len(kept.keys() & {0, 1, 2, 3}) == len(kept.keys() & {4, 8}) == 1


def test_only_the_rows_that_hold_benchmark_text_go(spark, folder):
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("item_id = 1").first().text
    rows = [(1, f"before {item} after"), (1, prose(50)), (None, item), (None, prose(50)), (7, None)]
    assert sorted(texts(drop_benchmark_leaks(spark, table(spark, rows), folder))) == [1, 3, 4]


def test_all_stages_pack_what_is_left(spark, folder):
    packed = run(spark, folder).collect()
    assert {r.doc_id for r in packed} == {n for n in range(400) if n % 4}


def test_an_empty_table_stays_empty(spark, folder):
    docs = table(spark, [(1, "x")]).limit(0)
    for _, stage in STAGES:
        assert stage(spark, docs, folder).collect() == []
