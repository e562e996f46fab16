"""k-means over whole-number vectors that measures few distances, by bounds kept over rounds.

Every vector remembers, for each centroid, the distance last measured and the round of that
measurement. Centroids of all rounds are kept, so a remembered distance is loosened by how far
the centroid has moved in total since then (the length of the summed displacement), which is
never more than the sum of its moves round by round. Only centroids that the loosened bounds
cannot rule out are measured again, and those are measured exactly, so the result is that of
comparing every vector with every centroid.

Vectors travel in blocks with their bounds. A round reads and writes each block once and hands
on only the sums of the vectors that changed sides; nothing is shuffled but those sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.common import stored

STATE = (
    "ids binary, vectors binary, clusters binary, distances binary, rounds binary,"
    " moves array<struct<cluster:int,size:bigint,total:array<bigint>>>"
)
ASSIGNED = "vec_id bigint, cluster int, distance bigint"
# How far rounding may put a measured length off, relative and absolute.
_SLACK, _LEAST = 1e-9, 1e-6


@dataclass
class Clustering:
    """``assigned`` (vec_id, cluster, distance) and the centroids that the distances are taken from."""

    assigned: DataFrame
    centroids: np.ndarray


def largest_component(dims: int) -> int:
    """The size up to which squared distances between vectors of ``dims`` components fit in 64 bits."""
    return int((2**61 / dims) ** 0.5)


def squared_distances(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number rows to a whole-number point."""
    apart = vectors.astype(np.int64) - centroid
    return np.einsum("ij,ij->i", apart, apart)


class Bounds:
    """Distances of a block of vectors to all centroids, as measured in earlier rounds.

    ``history[t]`` holds the centroids of round ``t``. ``rounds[i, j]`` is the round in which
    vector ``i`` was last measured against centroid ``j``, and ``distances[i, j]`` the length found.
    """

    def __init__(self, vectors: np.ndarray, clusters: np.ndarray, distances: np.ndarray, rounds: np.ndarray):
        self.vectors, self.clusters, self.distances, self.rounds = vectors, clusters, distances, rounds

    @classmethod
    def unmeasured(cls, vectors: np.ndarray, k: int) -> "Bounds":
        n = len(vectors)
        return cls(vectors, np.full(n, -1, np.int32), np.zeros((n, k)), np.full((n, k), -1, np.int32))

    def assign(self, history: np.ndarray) -> np.ndarray:
        """Move every vector to its nearest centroid (ties: smaller number); return squared distances.

        How many distances this took is kept in ``measured``.
        """
        now, n = len(history) - 1, len(self.vectors)
        k = history.shape[1]
        moved = np.sqrt(((history[now].astype(np.float64) - history) ** 2).sum(axis=2))  # round, centroid
        drift = moved[self.rounds, np.arange(k)]
        lower = self.distances * (1 - _SLACK) - drift * (1 + _SLACK) - _LEAST
        lower[self.rounds < 0] = -np.inf
        exact = np.full((n, k), np.iinfo(np.int64).max)
        self.measured = 0

        def measure(rows: np.ndarray, j: int) -> None:
            exact[rows, j] = squared_distances(self.vectors[rows], history[now, j])
            self.distances[rows, j] = np.sqrt(exact[rows, j])
            self.rounds[rows, j] = now
            self.measured += rows.size

        # The own centroid first: its exact distance is the bar for all others.
        for j in range(k):
            measure(np.flatnonzero(self.clusters == j), j)
        best = exact.min(axis=1)
        for j in range(k):
            open_ = (exact[:, j] == np.iinfo(np.int64).max) & (lower[:, j] <= np.sqrt(best))
            rows = np.flatnonzero(open_)
            measure(rows, j)
            best[rows] = np.minimum(best[rows], exact[rows, j])
        self.clusters = exact.argmin(axis=1).astype(np.int32)
        return best


def _moves(vectors: np.ndarray, before: np.ndarray, after: np.ndarray) -> list[dict]:
    """What each cluster gained and lost: numbers of vectors and their sums."""
    changed = np.flatnonzero(before != after)
    moves = []
    for j in np.union1d(before[changed], after[changed]):
        if j >= 0:
            came, left = vectors[changed[after[changed] == j]], vectors[changed[before[changed] == j]]
            total = came.sum(axis=0, dtype=np.int64) - left.sum(axis=0, dtype=np.int64)
            moves.append({"cluster": int(j), "size": len(came) - len(left), "total": total.tolist()})
    return moves


def _pack(vectors: DataFrame, dims: int, scale: int, size: int) -> DataFrame:
    """Blocks of up to ``size`` vectors as ``floor(scale * x)``, nothing measured yet."""
    most = largest_component(dims)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, size):
                batch = whole.slice(at, size)
                ids, rows = [], []
                for vec_id, v in zip(batch.column("vec_id").to_pylist(), batch.column("vector"), strict=True):
                    if not v.is_valid or len(v.values) != dims or v.values.null_count:
                        continue
                    x = np.floor(v.values.to_numpy().astype(np.float64) * scale)
                    if np.isfinite(x).all() and np.abs(x).max() <= most:
                        ids.append(vec_id)
                        rows.append(x)
                if ids:
                    block = Bounds.unmeasured(np.array(rows).astype("<i4"), 0)
                    yield _record(np.array(ids, "<i8").tobytes(), block, [])

    return vectors.mapInArrow(run, STATE)


def _record(ids: bytes, block: Bounds, moves: list[dict]) -> pa.RecordBatch:
    kind = pa.list_(pa.struct([("cluster", pa.int32()), ("size", pa.int64()), ("total", pa.list_(pa.int64()))]))
    parts = [block.vectors, block.clusters, block.distances, block.rounds]
    return pa.RecordBatch.from_arrays(
        [pa.array([ids]), *[pa.array([p.tobytes()]) for p in parts], pa.array([moves], kind)],
        names=["ids", "vectors", "clusters", "distances", "rounds", "moves"],
    )


def _blocks(batches: Iterator[pa.RecordBatch], dims: int, k: int) -> Iterator[tuple[bytes, Bounds]]:
    for batch in batches:
        for ids, vectors, clusters, distances, rounds in zip(*batch.columns[:5], strict=True):
            points = np.frombuffer(vectors.as_buffer(), "<i4").reshape(-1, dims)
            if not len(distances.as_buffer()):
                yield ids.as_py(), Bounds.unmeasured(points, k)
                continue
            yield ids.as_py(), Bounds(
                points, np.frombuffer(clusters.as_buffer(), "<i4"),
                np.frombuffer(distances.as_buffer(), "<f8").reshape(-1, k).copy(),
                np.frombuffer(rounds.as_buffer(), "<i4").reshape(-1, k).copy(),
            )


def cluster_vectors(
    vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: str = "1",
    block: int = 1024,
) -> Clustering:
    """Cluster ``vectors`` (vec_id, vector) by ``rounds`` of k-means, then assign them once more.

    Components count as ``floor(scale * x)``. Centroids start as the ``k`` vectors whose
    ``sha256(seed:vec_id)`` is least (fewer vectors: fewer centroids) and move to the floor of their
    vectors' mean; one left without vectors stays where it is. Distances are squared; equal ones go
    to the centroid of smaller number.

    Left out are rows without an id, vectors of another length, and those that hold null or
    non-finite components or any so large that a squared distance would pass 64 bits. Repeated
    rows each count as a vector. No vectors give an empty result.
    """
    spark = vectors.sparkSession
    usable = vectors.where("vec_id is not null").select("vec_id", "vector")
    state = stored(_pack(usable, dims, scale, block), "vector-blocks")
    history = _first_centroids(state, k, dims, seed)[None]
    k = history.shape[1]
    totals, sizes = np.zeros((k, dims), object), [0] * k

    for at in range(rounds if k else 0):
        state = stored(state.mapInArrow(_round(history, dims, k), STATE), f"clusters-{at}")
        gained = state.select(F.explode("moves").alias("m")).select("m.cluster", "m.size", F.posexplode("m.total"))
        # One row per centroid and dimension, whatever the number of vectors.
        sums = gained.groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total"), F.sum("size").alias("size"))
        for row in sums.collect():
            totals[row.cluster, row.pos] += int(row.total)
            if row.pos == 0:
                sizes[row.cluster] += row["size"]
        centroids = history[-1].copy()
        for j, n in enumerate(sizes):
            if n:
                centroids[j] = [t // n for t in totals[j]]
        history = np.concatenate([history, centroids[None]])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, part in _blocks(batches, dims, k):
            squares = part.assign(history)
            yield pa.RecordBatch.from_pydict(
                {"vec_id": np.frombuffer(ids, "<i8"), "cluster": part.clusters, "distance": squares}
            )

    if not k:
        return Clustering(spark.createDataFrame([], ASSIGNED), history[-1])
    return Clustering(stored(state.mapInArrow(finish, ASSIGNED), "assigned"), history[-1])


def _round(history: np.ndarray, dims: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, part in _blocks(batches, dims, k):
            before = part.clusters
            part.assign(history)
            yield _record(ids, part, _moves(part.vectors, before, part.clusters))

    return run


def _first_centroids(state: DataFrame, k: int, dims: int, seed: str) -> np.ndarray:
    """The vectors whose hashed ids are least, in order of their hashes; equal ids by their components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, part in _blocks(batches, dims, 0):
            hashes = [hashlib.sha256(f"{seed}:{i}".encode()).hexdigest() for i in np.frombuffer(ids, "<i8")]
            lead = sorted(range(len(hashes)), key=hashes.__getitem__)[:k]
            yield pa.RecordBatch.from_pydict(
                {"hash": [hashes[i] for i in lead], "vector": pa.array([part.vectors[i].tolist() for i in lead], pa.list_(pa.int32()))}
            )

    first = state.mapInArrow(run, "hash string, vector array<int>").orderBy("hash", "vector").limit(k).collect()
    return np.array([r.vector for r in first], np.int64).reshape(-1, dims)


def with_inertia(clustering: Clustering) -> DataFrame:
    """Each vector with its cluster, the summed distances of its cluster and of all, and its centroid's digest."""
    assigned, spark = clustering.assigned, clustering.assigned.sparkSession
    digests = [
        (j, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for j, c in enumerate(clustering.centroids.tolist())
    ]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    per_cluster = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    found = per_cluster.collect()  # one row per centroid
    inertia = spark.createDataFrame(
        [(r.cluster, r.cluster_inertia, sum(x.cluster_inertia for x in found)) for r in found],
        "cluster int, cluster_inertia bigint, inertia bigint",
    )
    return assigned.join(F.broadcast(inertia.join(named, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
