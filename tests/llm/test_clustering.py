import hashlib
import math

import numpy as np
import pytest

from tripstar.llm.clustering import Bounds, cluster_vectors, with_inertia

ROWS = "vec_id bigint, vector array<float>"


def plain_k_means(rows, k, rounds, scale):
    """Compare every vector with every centroid in each round, in whole numbers."""
    points = {i: np.floor(np.array(v, np.float32).astype(float) * scale).astype(int) for i, v in rows}
    order = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [points[i] for i in order[:k]]

    def nearest():
        return {i: min((int(((p - c) ** 2).sum()), j) for j, c in enumerate(centroids)) for i, p in points.items()}

    for _ in range(rounds):
        own = nearest()
        for j in range(len(centroids)):
            members = [points[i] for i in points if own[i][1] == j]
            if members:
                centroids[j] = sum(members) // len(members)
    return {i: (j, d) for i, (d, j) in nearest().items()}, centroids


@pytest.mark.parametrize("k, rounds, dims", [(5, 3, 6), (16, 6, 3), (3, 0, 2)])
def test_clusters_equal_a_full_comparison(spark, k, rounds, dims):
    rng = np.random.default_rng(k)
    rows = [(i, (rng.normal(size=dims) / 2 + i % 4).astype(np.float32).tolist()) for i in range(600)]
    rows += [(i, rows[1][1]) for i in range(700, 800)]  # many copies of one vector
    odd = [(900, None), (901, [None] * dims), (902, [math.inf] * dims), (903, [1.0] * (dims + 1)), (904, [1e30] * dims), (905, []), (None, [1.0] * dims)]
    table = spark.createDataFrame(rows + odd, ROWS).selectExpr("*", "vec_id as cluster")
    found = cluster_vectors(table, k=k, rounds=rounds, dims=dims, scale=16, block=50)
    want, centroids = plain_k_means(rows, k, rounds, 16)
    out = with_inertia(found).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in out} == want and len(out) == len(want)
    assert found.centroids.tolist() == [c.tolist() for c in centroids]
    assert {r.inertia for r in out} == {sum(d for _, d in want.values())}
    for r in out:
        assert r.cluster_inertia == sum(d for j, d in want.values() if j == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster].tolist())).encode()).hexdigest()


def test_bounds_spare_most_distances_once_centroids_settle():
    rng = np.random.default_rng(1)
    centres = rng.integers(-4000, 4000, (8, 16))
    vectors = (centres[rng.integers(0, 8, 2000)] + rng.integers(-50, 50, (2000, 16))).astype("<i4")
    block, history = Bounds.unmeasured(vectors, 8), centres[None] + 3
    block.assign(history)
    assert block.measured == 16000
    for _ in range(4):
        history = np.concatenate([history, history[-1:] + rng.integers(-2, 3, (1, 8, 16))])
        block.assign(history)
        assert block.measured == 2000  # only the own centroid


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(7, [0.5, -0.5]), (7, [0.5, -0.5])], ROWS)
    out = with_inertia(cluster_vectors(one, dims=2)).collect()
    assert [(r.vec_id, r.cluster, r.distance, r.inertia) for r in out] == [(7, 0, 0, 0)] * 2
    assert with_inertia(cluster_vectors(one.limit(0), dims=2)).collect() == []
