"""The texts, labels and disguised spellings are made up for the test."""

import random

import numpy as np

from tripstar.llm.toxicity import Restorer, letter_counts, score_toxicity, train


def test_disguises_are_undone_and_new_texts_scored(spark, documents):
    rng = random.Random(1)
    plain = "the river runs along green meadows where quiet farmers grow barley every spring".split()
    rows = [(n, " ".join(rng.choices(plain, k=20) + ["stupid"] * (n % 3 == 0))) for n in range(300)]
    docs = documents(rows)
    restorer = Restorer(letter_counts(docs))
    assert restorer.restore(["5tup1d", "stuuupid", "st.u.pid", "river"]) == ["stupid"] * 3 + ["river"]

    labels = spark.createDataFrame([(n, int(n % 3 == 0)) for n in range(300)] + [(999, 1), (1, None)], "doc_id bigint, toxic int")
    model = train(docs, labels)
    new = [(1, "a stupid river"), (2, "a 5tup1d river"), (3, "s t u p i d meadows"), (4, "green meadows"), (5, None), (6, "")]
    scores = {r.doc_id: r.score for r in score_toxicity(documents(new), model).collect()}
    assert all(scores[n] > 0.5 for n in (1, 2, 3)) and all(scores[n] < 0.3 for n in (4, 5, 6))


def test_without_labels_all_texts_score_alike(spark, documents):
    model = train(documents([(1, "x")]), spark.createDataFrame([], "doc_id bigint, toxic int"))
    scores = [r.score for r in score_toxicity(documents([(1, "x"), (2, None)]), model).collect()]
    assert np.ptp(scores) == 0
    assert score_toxicity(documents([]), model).collect() == []
