"""Exact top-k search by inner product over integer vectors.

Candidates lie in blocks of vertical layout, one row per dimension. A query adds up its
products a few dimensions at a time; after each step, the lengths of what remains of both
vectors bound what a candidate can still gain, and only those that can still reach the best
k go on. Blocks of queries meet blocks of candidates in an equi-join, so neither side is held
whole anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.common import stored

BLOCK_SCHEMA = "dims int, n int, ids binary, vectors binary, nth bigint"
HITS = "query_id bigint, vec_id bigint, score bigint"


def pack_blocks(vectors: DataFrame, scale: int, size: int) -> DataFrame:
    """Blocks of up to ``size`` vectors of equal dimension, as 64-bit ``floor(scale * x)``.

    Vectors that are null, empty, or hold null or non-finite components are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nth = 0
        for whole in batches:
            for at in range(0, whole.num_rows, size):
                batch = whole.slice(at, size)
                ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
                by_dims: dict[int, list] = {}
                for vec_id, v in zip(ids, batch.column("vector"), strict=True):
                    if not v.is_valid or not len(v.values) or v.values.null_count:
                        continue
                    x = np.floor(v.values.to_numpy().astype(np.float64) * scale)
                    if np.isfinite(x).all():
                        by_dims.setdefault(x.size, []).append((vec_id, x))
                for dims, rows in by_dims.items():
                    block = np.array([x for _, x in rows]).T.astype("<i8")
                    own = np.array([i for i, _ in rows], "<i8")
                    yield pa.RecordBatch.from_pydict({
                        "dims": pa.array([dims], pa.int32()), "n": pa.array([len(rows)], pa.int32()),
                        "ids": [own.tobytes()], "vectors": [np.ascontiguousarray(block).tobytes()], "nth": [nth],
                    })
                    nth += 1

    return vectors.mapInArrow(run, BLOCK_SCHEMA)


class TopK:
    """The best ``k`` candidates so far of each query of a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, step: int):
        self.ids, self.vectors, self.k, self.step = ids, vectors, k, step
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]

    @staticmethod
    def _rest(vectors: np.ndarray, step: int) -> np.ndarray:
        """Length of each vector's part after 1, 2, ... steps of dimensions."""
        squares = np.add.reduceat(vectors.astype(np.float64) ** 2, np.arange(0, len(vectors), step), axis=0)
        return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1][1:])

    def meet(self, ids: np.ndarray, block: np.ndarray) -> None:
        """Let a block of candidates compete; equal scores go to the smaller id."""
        dims, step = len(block), self.step
        peak = max(float(np.abs(block).max()), float(np.abs(self.vectors).max()), 1.0)
        # Sums of whole numbers are exact in doubles up to 2**53; else count in integers.
        kind = np.float64 if peak * peak * dims < 2**53 else np.int64
        block, queries = block.astype(kind), self.vectors.T.astype(kind)
        rest, query_rest = self._rest(block, step), self._rest(self.vectors, step)
        first = queries[:, :step] @ block[:step]
        for q, own_id in enumerate(self.ids):
            scores, best_ids = self.best[q]
            at, sums = np.flatnonzero(ids != own_id), None
            if scores.size < self.k and at.size > self.k:
                # No bar yet: full scores of the most promising set one.
                lead = at[np.argpartition(-first[q, at], self.k)[: self.k]]
                bar = (queries[q] @ block[:, lead]).min()
            else:
                bar = scores[-1] if scores.size == self.k else -np.inf
            sums = first[q, at]
            for n, low in enumerate(range(step, dims, step)):
                gain = rest[n, at] * query_rest[n, q]
                alive = sums + gain * (1 + 1e-9) + 1e-6 >= bar
                at = at[alive]
                sums = sums[alive] + queries[q, low : low + step] @ block[low : low + step, at]
            keep = sums >= bar
            scores = np.concatenate([scores, sums[keep].astype(np.int64)])
            best_ids = np.concatenate([best_ids, ids[at[keep]]])
            order = np.lexsort((best_ids, -scores))[: self.k]
            self.best[q] = scores[order], best_ids[order]

    def hits(self) -> pa.RecordBatch:
        n = [len(s) for s, _ in self.best]
        return pa.RecordBatch.from_pydict({
            "query_id": np.repeat(self.ids, n),
            "vec_id": np.concatenate([i for _, i in self.best]),
            "score": np.concatenate([s for s, _ in self.best]),
        })


def top_matches(
    vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
    block: int = 2048, step: int = 16, slices: int = 24,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best candidates of each query, best first.

    Both inputs have ``vec_id`` and ``vector``. A query never meets a candidate of its own id,
    nor one of another dimension; equal scores rank by smaller id. Rows that repeat a vec_id
    count once (with the least vector). Queries without any candidate give no rows.
    """

    def blocks(df: DataFrame, name: str) -> DataFrame:
        once = df.where("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
        return stored(pack_blocks(once, scale, block), name)

    candidates, asked = blocks(vectors, "vector-blocks"), blocks(queries, "query-blocks")
    asked = asked.select(
        "dims", F.monotonically_increasing_id().alias("query_block"),
        F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
    )
    asked = stored(asked, "queries")
    # Every block of queries visits each slice of the candidates of its dimension.
    visits = asked.select("dims", "query_block").join(
        candidates.withColumn("slice", F.pmod(F.xxhash64("nth", "ids"), F.lit(slices))), "dims"
    )
    spread = asked.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slices - 1).cast("bigint")))).drop("dims")
    pairs = visits.join(spread, ["query_block", "slice"]).select(
        "query_block", "dims", "ids", "vectors", "query_ids", "query_vectors"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, top = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                query_block, dims, ids, data, query_ids, query_data = (c[row] for c in batch.columns)
                dims = dims.as_py()
                if query_block.as_py() != current:
                    if top:
                        yield top.hits()
                    own = np.frombuffer(query_ids.as_buffer(), "<i8")
                    top = TopK(own, np.frombuffer(query_data.as_buffer(), "<i8").reshape(dims, -1), k, step)
                    current = query_block.as_py()
                top.meet(np.frombuffer(ids.as_buffer(), "<i8"), np.frombuffer(data.as_buffer(), "<i8").reshape(dims, -1))
        if top:
            yield top.hits()

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.mapInArrow(run, HITS).withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
