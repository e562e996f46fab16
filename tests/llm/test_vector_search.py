import math

import numpy as np
import pytest

from tripstar.llm.vector_search import top_matches

ROWS = "vec_id bigint, vector array<float>"


@pytest.mark.parametrize("dims", [1, 7, 40])
def test_matches_equal_a_full_comparison(spark, dims):
    rng = np.random.default_rng(dims)
    rows = [(i, (rng.normal(size=dims) / 3).astype(np.float32).tolist()) for i in range(400)]
    rows += [(i, rows[0][1]) for i in range(400, 460)]
    odd = [(900, None), (901, [None] * dims), (902, [math.nan] * dims), (903, [1.0] * (dims + 1)), (None, [1.0] * dims)]
    vectors = spark.createDataFrame(rows + odd + rows[:3], ROWS)
    out = top_matches(vectors, vectors.where("vec_id % 50 = 0"), k=5, block=64, step=3, slices=3).collect()
    ints = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows}
    want = []
    for q in [i for i in ints if i % 50 == 0]:
        best = sorted((-int(ints[q] @ v), i) for i, v in ints.items() if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, out)) == sorted(want)


def test_fewer_candidates_than_asked_for(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0])], ROWS)
    assert [tuple(r) for r in top_matches(vectors, vectors.where("vec_id = 0")).collect()] == [(0, 1, 1, 256 * 512)]
    assert top_matches(vectors.limit(0), vectors.limit(0)).collect() == []
