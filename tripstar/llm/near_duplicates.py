"""Groups of near-duplicate documents, by a chosen-path set similarity join.

Documents are sets of word shingles; equal sets count as one. Trees of minwise tokens split
the sets: every node picks tokens of the sets' sketches, and sets with the same token go on
together. Nodes that have become small are compared member by member. A pair as similar as
the threshold survives a level with even odds of being found or split, so a few independent
trees find it almost surely. What looks similar is confirmed on the full sets.

Nodes that stay large hold many copies of one text. Their members are compared with the most
central ones, which links most of them; then those left outside the node's largest component
are compared with all members. Where too many are left for that, the node splits further.

Sketches are short, so that they can travel down all trees. In a large group of loosely related
texts they take very many pairs for similar. After the first pass, sets that seem to have a partner
in another component therefore meet once more, with their least hashes. These settle short texts
exactly, and only pairs that pass are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.common import map_rows, stored
from tripstar.llm.components import connected_components

TOKENS = 128
_MIX = np.uint64(0x9E3779B97F4A7C15)
_HASHES = np.random.default_rng(2024).integers(0, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
ROWS = "node bigint, leads boolean, set_key bigint, sketch binary"
CARRIED = ("set_key", "sketch")
MEMBER = ("node", "leads", *CARRIED, "component")
LEAST = 1024  # hashes of a set that settle whether two sets are similar enough to be confirmed


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words; a shorter text is one run."""
    own = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not own:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, own), np.uint64, len(own))
    width = min(words, len(own))
    runs = np.full(len(own) - width + 1, np.uint64(width))
    for n in range(width):
        runs = (runs ^ hashes[n : len(own) - width + 1 + n]) * _MIX
        runs ^= runs >> np.uint64(31)
    return np.unique(runs)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """For each of ``TOKENS`` hash functions, 8 bits of the least value over the set."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, hashes.size, 2048):
        np.minimum(least, (hashes[at : at + 2048, None] * _HASHES).min(axis=0), out=least)
    return (least * _MIX >> np.uint64(56)).astype(np.uint8)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = np.intersect1d(a, b, assume_unique=True).size
    return 100 * shared >= percent * (a.size + b.size - shared)


def likely(own: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of ``others`` may be similar to ``own``, all given as the ``LEAST`` least hashes of sets.

    Two sets are compared up to the greatest hash that both lists reach. That is exact for sets of fewer
    than ``LEAST`` hashes; for larger ones, four standard errors are allowed.
    """
    sizes = np.array([x.size for x in others])
    top = np.iinfo(np.uint64).max
    reach = np.array([x[-1] if x.size >= LEAST else top for x in others], np.uint64)
    if own.size >= LEAST:
        reach = np.minimum(reach, own[-1])
    hashes, owner = np.concatenate(others), np.repeat(np.arange(sizes.size), sizes)
    inside = hashes <= reach[owner]
    at = np.minimum(np.searchsorted(own, hashes), own.size - 1)
    shared = np.bincount(owner, inside & (own[at] == hashes), sizes.size)
    union = np.bincount(owner, inside, sizes.size) + np.searchsorted(own, reach, "right") - shared
    share = percent / 100
    slack = np.where(reach < top, 4 * np.sqrt(share * (1 - share) * union), 0.0)
    return 100 * (shared + slack) >= percent * union


def _branch(nodes: np.ndarray, sketches: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and child nodes: each node splits by one token, and by a second one now and then.

    The odds make 100 / percent children on average, as many as a pair at the threshold loses.
    """
    mixed = (nodes.view(np.uint64) ^ np.uint64(0x5851F42D4C957F2D)) * _MIX
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX
    again = np.flatnonzero((mixed >> np.uint64(40)) % np.uint64(1000) < 1000 * (100 - percent) // percent)
    rows = np.concatenate([np.arange(nodes.size), again])
    second = np.arange(rows.size) >= nodes.size
    token = ((mixed[rows] >> np.uint64(12)) + second * np.uint64(17)) % np.uint64(TOKENS)
    value = sketches[rows, token.astype(np.int64)].astype(np.uint64)
    child = ((mixed[rows] ^ token << np.uint64(16) ^ value) + np.uint64(1)) * _MIX
    return rows, (child ^ child >> np.uint64(29)).view(np.int64)


def _split(frame: DataFrame, percent: int, levels: int = 1) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column("node").to_numpy()
            if not nodes.size:
                continue
            data = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, TOKENS)
            rows = np.arange(nodes.size)
            for _ in range(levels):
                own, nodes = _branch(nodes, data[rows], percent)
                rows = rows[own]
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes), pa.array(np.zeros(nodes.size, bool)), *(batch.column(c).take(pa.array(rows)) for c in CARRIED)],
                names=["node", "leads", *CARRIED],
            )

    return frame.select("node", "leads", *CARRIED).mapInArrow(run, ROWS)


def _pairs_in(data: np.ndarray, components: np.ndarray, percent: int, best: bool, leads: int) -> Iterator[tuple[int, int]]:
    """Pairs of members of one node that look similar and are in different components.

    With ``best``, each member is only paired with the most similar one before it, among the
    first ``leads`` members and among the others.
    """
    if len(data) <= 64:
        alike = (data[:, None, :] == data[None, :, :]).mean(axis=2)
    else:
        same = np.zeros((len(data), len(data)), np.uint8)
        for values in np.ascontiguousarray(data.T):
            same += values[:, None] == values[None, :]
        alike = same / TOKENS
    alike[components[:, None] == components[None, :]] = 0.0
    alike = np.tril(alike, -1)
    if best:
        for part in (alike[:, :leads], alike[:, leads:]):
            if part.size:
                part[np.arange(part.shape[1])[None, :] != part.argmax(axis=1)[:, None]] = 0.0
    # Three and a half standard errors of the estimate below the threshold.
    share = percent / 100
    yield from np.argwhere(alike >= share - 3.5 * np.sqrt(share * (1 - share) / TOKENS)).tolist()


def _settled(pairs: Iterator[tuple[int, int]], hashes: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """The pairs that the sets' least hashes let pass; ``pairs`` come ordered by their first member."""
    for n, own in groupby(pairs, key=lambda pair: pair[0]):
        partners = [m for _, m in own]
        passed = likely(hashes[n], [hashes[m] for m in partners], percent)
        yield from ((n, m) for m, ok in zip(partners, passed, strict=True) if ok)


def _compare(frame: DataFrame, percent: int, best: bool, members: bool = False) -> DataFrame:
    """Pairs ``a, b`` of sets that share a node and look similar.

    Where ``frame`` has the ``least`` hashes of its sets, these decide as well. With ``members``, the result
    is the rows of ``frame`` that have a partner in their node, which grow with the sets, not the pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            nodes = table.column("node").to_numpy()
            last = int(np.searchsorted(nodes, nodes[-1])) if nodes.size else 0
            yield from pairs(table.slice(0, last))
            rest = table.slice(last)  # the last node may go on in the next batch
        if rest is not None:
            yield from pairs(rest)

    def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        nodes = table.column("node").to_numpy()
        starts = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]]) if nodes.size else np.zeros(0, int)
        sizes = np.diff(np.r_[starts, nodes.size])
        keys, components = table.column("set_key").to_numpy(), table.column("component").to_numpy()
        leads, sketches, found, paired = table.column("leads").to_numpy(), table.column("sketch"), set(), set()
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
            data = np.frombuffer(b"".join(sketches.slice(start, size).to_pylist()), np.uint8).reshape(-1, TOKENS)
            own = keys[start : start + size].tolist()
            alike = _pairs_in(data, components[start : start + size], percent, best, int(leads[start : start + size].sum()))
            if members:
                paired.update(start + n for pair in alike for n in pair)
                continue
            if "least" in table.column_names:
                hashes = [np.frombuffer(x, np.uint64) for x in table.column("least").slice(start, size).to_pylist()]
                alike = _settled(alike, hashes, percent)
            found.update((min(own[n], own[m]), max(own[n], own[m])) for n, m in alike)
        if members:
            yield from table.take(pa.array(sorted(paired), pa.int64())).select([*MEMBER]).combine_chunks().to_batches()
            return
        a, b = list(zip(*found, strict=True)) or [(), ()]
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    together = frame.repartition("node").sortWithinPartitions("node", F.desc("leads"), "set_key")
    return together.mapInArrow(run, f"{ROWS}, component bigint" if members else "a bigint, b bigint")


def _sift(frame: DataFrame, percent: int, small: int, levels: int) -> tuple[DataFrame, DataFrame | None]:
    """The members of nodes small enough to compare member by member, and those of the others.

    Large nodes split by up to ``levels`` further tokens.
    """
    done = None
    for level in range(levels + 1):
        large = stored(frame.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > small), "large-nodes")
        ready = frame.join(large, "node", "left_anti")
        done = ready if done is None else done.unionAll(ready)
        if large.isEmpty():
            return stored(done, "nodes-to-compare"), None
        frame = stored(frame.join(large.select("node"), "node", "left_semi"), "large-node-sets")
        if level < levels:
            frame = _split(frame, percent)
    return stored(done, "nodes-to-compare"), frame


def _typical(sketches: pd.Series) -> pd.Series:
    """The most frequent value of each token over a list of sketches."""

    def of(own) -> bytes:
        data = np.frombuffer(b"".join(own), np.uint8).reshape(-1, TOKENS)
        return data[(data[:, None] == data[None]).sum(axis=0).argmax(axis=0), np.arange(TOKENS)].tobytes()

    return sketches.map(of)


def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """How many tokens two sketches share."""
    if a.empty:
        return pd.Series([], dtype="int32")
    first, second = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, TOKENS) for x in (a, b))
    return pd.Series((first == second).sum(axis=1).astype(np.int32))


def _central(members: DataFrame) -> DataFrame:
    """A few members of each node that are most like its members ``outside`` the largest component."""

    def dealt(parts: int):
        return F.pmod(F.xxhash64("set_key", "node"), F.lit(parts)).alias("part")

    some = members.where("outside").groupBy("node", dealt(32)).agg(F.min(F.struct("set_key", "sketch")).alias("one"))
    typical = stored(some.groupBy("node").agg(F.collect_list("one.sketch").alias("all")).select(
        "node", F.pandas_udf(_typical, "binary")("all").alias("typical")
    ), "typical-sketches")
    scored = members.join(typical, "node").withColumn("score", F.pandas_udf(_agreement, "int")("sketch", "typical"))
    best = scored.groupBy("node", dealt(16)).agg(F.max(F.struct("score", "set_key", "sketch", "component")).alias("one"))
    return best.select("node", "one.set_key", "one.sketch", "one.component")


def _large_nodes(frame: DataFrame, wide: int) -> tuple[DataFrame, DataFrame]:
    """Portions of large nodes to compare, and the members of nodes that this does not finish.

    Every portion gets the same leading members. These are all that are outside the node's
    largest component if they are ``wide`` at most, which leaves no pair out, and else the
    central ones. A node within one component has nothing to add.
    """
    sizes = frame.groupBy("node", "component").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.groupBy("node").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("main"))
    sizes = stored(sizes.where("n > main.n").select(
        "node", F.ceil(F.col("n") / wide).cast("bigint").alias("portions"), F.col("main.component").alias("main"),
        (F.col("n") - F.col("main.n") <= wide).alias("last"),
    ), "large-node-sizes")
    members = stored(frame.join(sizes, "node").withColumn("outside", F.col("component") != F.col("main")), "large-node-members")
    rest = members.where("not last")
    carried = [*CARRIED, "component"]
    leads = members.where("last and outside").select("node", *carried).unionAll(_central(rest).select("node", *carried))
    leads = leads.join(sizes, "node").withColumn("portion", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("portions") - 1)))
    followers = members.where("not (last and outside)").withColumn("portion", F.pmod(F.xxhash64("set_key", "node"), "portions"))
    portions = [x.select(F.xxhash64("node", "portion").alias("node"), F.lit(first).alias("leads"), *carried)
                for x, first in ((leads, True), (followers, False))]
    return stored(portions[0].unionAll(portions[1]), "node-portions"), rest.select("node", "leads", *CARRIED)


def _confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough. The text of ``a`` is often the same in a row."""

    @F.pandas_udf("boolean")
    def confirmed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        last, own = None, None
        for first, second in batches:
            out = []
            for a, b in zip(first, second, strict=True):
                if a != last:
                    last, own = a, shingles(a, words)
                out.append(similar(own, shingles(b, words), percent))
            yield pd.Series(out, dtype=bool)

    return (
        pairs.join(texts.select(F.col("set_key").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("set_key").alias("a"), F.col("text").alias("text_a")), "a")
        .where(confirmed("text_a", "text_b")).select("a", "b")
    )


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, trees: int = 8, small: int = 64, depth: int = 6
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked if their sets of ``words``-word shingles (A-Z lowered, words split
    at ASCII blanks) share at least ``percent`` of their union. ``component_id`` is the least
    doc_id reachable over links, and ``kept`` marks its document. Texts with fewer words are one
    shingle; without any, or missing, they are linked with nothing and kept. Repeated rows are
    linked with each other; a row without a doc_id never names its group. Other columns are
    ignored.
    """

    def make():
        def row(doc_id, text, text_key):
            own = shingles(text, words)
            if not own.size:
                return [(doc_id, text_key, 0, None, None)]
            key = xxhash.xxh3_64_intdigest(own.tobytes())
            return [(doc_id, text_key, own.size, key - (1 << 64) if key >> 63 else key, sketch(own).tobytes())]

        return row

    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    rows = stored(map_rows(
        docs, make, "doc_id bigint, text_key bigint, n_shingles bigint, set_key bigint, sketch binary"
    ), "shingle-sets")
    sets = stored(
        rows.where("set_key is not null").groupBy("set_key").agg(
            F.min("doc_id").alias("doc_id"), F.min(F.struct("doc_id", "text_key")).alias("holder"), F.min("sketch").alias("sketch")
        ), "distinct-sets",
    )
    roots = sets.select(
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(trees).cast("bigint"))).alias("node"),
        F.lit(False).alias("leads"), *CARRIED,
    )
    nodes, large = _sift(_split(roots, percent, levels=2), percent, small, depth - 2)

    def texts_of(keys: DataFrame) -> DataFrame:
        wanted = sets.join(keys.distinct(), "set_key", "left_semi")
        holders = wanted.select("set_key", F.col("holder.doc_id").alias("_id"), F.col("holder.text_key").alias("text_key"))
        return docs.join(
            holders, (docs["text_key"] == holders["text_key"]) & docs["doc_id"].eqNullSafe(holders["_id"])
        ).select("set_key", "text")

    @F.pandas_udf("binary")
    def least_hashes(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingles(text, words)[:LEAST].tobytes())

    def with_partners(members: DataFrame) -> DataFrame:
        """Members that seem similar to one of another component, with their least hashes."""
        paired = stored(_compare(members, percent, best=False, members=True), "sets-with-partners")
        least = stored(texts_of(paired.select("set_key")).select("set_key", least_hashes("text").alias("least")), "least-hashes")
        return paired.join(least, "set_key")

    def confirmed(members: DataFrame, best: bool) -> DataFrame:
        compared = _compare(members if best else with_partners(members), percent, best)
        pairs = stored(compared.where("a <> b").distinct(), "similar-pairs")
        texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("set_key")))
        return stored(_confirm(pairs, stored(texts, "similar-texts"), words, percent), "links")

    def labelled(members: DataFrame) -> DataFrame:
        if groups is None:
            return members.withColumn("component", F.col("set_key"))
        named = members.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
        return named.select(*members.columns, F.coalesce("component", "set_key").alias("component"))

    # The most similar sets first. After that only pairs between components can add anything,
    # so that a large group never gives all its pairs.
    links, groups = None, None
    while True:
        members, rest = labelled(nodes), None
        if large is not None:
            portions, rest = _large_nodes(labelled(large), 8 * small)
            members = members.unionAll(portions.select(members.columns))
        first = links is None
        found = confirmed(members, best=first)
        if first or not found.isEmpty():
            links = found if first else links.unionAll(found)
            groups = stored(connected_components(links), "components")
        if first:
            continue
        if rest is None or rest.isEmpty():
            break
        nodes, large = _sift(_split(rest, percent), percent, small, 1)
    groups = groups.withColumnRenamed("node", "set_key")
    named = sets.select("set_key", "doc_id").join(groups, "set_key", "left")
    component = F.coalesce("component", "set_key")
    least = named.groupBy(component.alias("component")).agg(F.min("doc_id").alias("component_id"))
    names = named.select("set_key", component.alias("component")).join(least, "component").select("set_key", "component_id")
    joined = rows.select("doc_id", "n_shingles", "set_key").join(names, "set_key", "left")
    component_id = F.coalesce("component_id", "doc_id")
    return joined.select(
        "doc_id", "n_shingles", component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )
