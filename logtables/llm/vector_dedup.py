"""Near-duplicate vectors by a forest of random-projection trees.

Each tree cuts the vectors again and again with random hyperplanes. Vectors close to a cut go to
both sides, so near neighbours rarely lose each other, and what one tree misses another finds.
Vectors that share a leaf are compared exactly. The trees are fitted on a bounded sample, and every
vector is sent through every tree. In a large table some leaves hold too many vectors then. Such a leaf
gets a tree of its own, fitted on its own vectors, again and again until no leaf is too large. So the
work grows with the table and not with its square.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtables.operators.components import connected_components
from logtables.session import ship_by_value, stored

#: Vectors the trees are fitted on, at most.
SAMPLE_ROWS = 20_000
#: Vectors compared at a time. Larger leaves are compared block against block.
BLOCK_ROWS = 1024
#: Leaves with more vectors are cut again, where their vectors lie far enough apart.
LEAF_LIMIT = 4096
#: Vectors of one leaf that a task sends through the leaf's own tree at a time, about.
PART_ROWS = 50_000


class Forest(NamedTuple):
    """Nodes of all trees. A node is a cut with two children, or a leaf where ``left`` is -1."""

    roots: list[int]
    directions: np.ndarray
    cuts: np.ndarray
    left: np.ndarray
    right: np.ndarray
    margin: float

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(row, leaf)`` for every leaf that each unit vector reaches."""
        found: list[tuple[np.ndarray, int]] = []
        waiting = [(root, np.arange(len(vectors))) for root in self.roots]
        while waiting:
            node, rows = waiting.pop()
            if self.left[node] < 0 or not len(rows):
                found.append((rows, node))
                continue
            beyond = vectors[rows] @ self.directions[node] - self.cuts[node]
            waiting.append((self.left[node], rows[beyond <= self.margin]))
            waiting.append((self.right[node], rows[beyond >= -self.margin]))
        return np.concatenate([rows for rows, _ in found]), np.repeat([n for _, n in found], [len(r) for r, _ in found])


def fit_forest(sample: np.ndarray, rows: int, threshold: float, trees: int = 4, leaf_rows: int = 500, seed: int = 3) -> Forest:
    """Fit trees on unit vectors so that ``rows`` vectors end in leaves of about ``leaf_rows``.

    Each cut is the best of several random directions and places near the median: the one with the
    fewest vectors close to it. A node whose vectors lie too close together to be cut stays a leaf.
    """
    rng = np.random.default_rng(seed)
    width = sample.shape[1]
    # Half the usual difference of projections between two vectors that just reach the threshold.
    margin = 0.5 * np.sqrt(2 * (1 - threshold) / width)
    directions, cuts, left, right, roots = [], [], [], [], []
    least = max(16, leaf_rows * len(sample) // max(rows, 1))

    def grow(held: np.ndarray) -> int:
        node = len(cuts)
        directions.append(np.zeros(width))
        cuts.append(0.0)
        left.append(-1)
        right.append(-1)
        if len(held) <= least:
            return node
        best = (0.5, None, 0.0)
        for direction in rng.standard_normal((8, width)):
            direction /= np.linalg.norm(direction)
            along = sample[held] @ direction
            for cut in np.quantile(along, [0.3, 0.4, 0.5, 0.6, 0.7]):
                close = float((np.abs(along - cut) <= margin).mean())
                if close < best[0]:
                    best = (close, direction, float(cut))
        if best[1] is not None:
            directions[node], cuts[node] = best[1], best[2]
            beyond = sample[held] @ best[1] - best[2]
            left[node], right[node] = grow(held[beyond <= margin]), grow(held[beyond >= -margin])
        return node

    for _ in range(trees):
        roots.append(grow(np.arange(len(sample))))
    return Forest(roots, np.array(directions), np.array(cuts), np.array(left), np.array(right), margin)


def unit_rows(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors in double precision, scaled to length 1 and filled up with zeros to ``width``."""
    offsets = vectors.offsets.to_numpy()
    sizes = np.diff(offsets)
    filled = np.zeros((len(sizes), width))
    filled[np.arange(width) < sizes[:, None]] = vectors.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]]
    filled /= np.maximum(np.abs(filled).max(axis=1, keepdims=True), np.finfo(float).tiny)
    return filled / np.linalg.norm(filled, axis=1, keepdims=True)


def compare(ids: np.ndarray, vectors: np.ndarray, copies: np.ndarray, blocks: np.ndarray, earlier: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For the vectors of one block, or of two: rows linked to each, and the smallest id it is tied to.

    ``earlier`` marks the leaves that were met before; a pair that shares one is counted there.
    With two blocks only pairs between them count.
    """
    linked = vectors @ vectors.T >= threshold
    np.fill_diagonal(linked, False)
    counted = linked & (earlier @ earlier.T == 0)
    if blocks.min() != blocks.max():
        counted &= blocks[:, None] != blocks[None]
    tied = ids.copy()
    while True:
        lowest = np.minimum(tied, np.where(linked, tied[None], np.iinfo(np.int64).max).min(axis=1))
        if (lowest == tied).all():
            return counted @ copies, tied
        tied = lowest


def cut_again(placed: DataFrame, width: int, threshold: float) -> DataFrame:
    """Cut the leaves that hold more than ``LEAF_LIMIT`` vectors by trees fitted on their own vectors.

    ``placed`` has ``node``, ``vector`` and ``leaves``. No task gets more of a leaf than the sample its tree
    is fitted on, or a part of it to be sent through the tree. A tree travels only to the parts of its
    leaf. Leaves of vectors too close together to be cut stay as they are, so this ends when a
    pass no longer makes the large leaves clearly smaller.
    """
    before = float("inf")
    while True:
        sizes = placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.count("*").alias("rows"))
        large = stored(sizes.where(F.col("rows") > LEAF_LIMIT), "large-leaves")
        held = large.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
        if held == 0 or held > 0.9 * before:
            return placed
        before = held
        members = placed.select("node", "vector", F.explode("leaves").alias("leaf")).join(large, "leaf")
        chosen = F.pmod(F.xxhash64("node", F.lit("sample")), F.col("rows")) < SAMPLE_ROWS

        def fit(group: pa.Table) -> pa.Table:
            known = unit_rows(group["vector"].combine_chunks(), width)
            leaf, rows = group["leaf"][0].as_py(), group["rows"][0].as_py()
            tree = fit_forest(known, rows, threshold, trees=1, seed=leaf % (1 << 32))
            return pa.table({"leaf": [leaf], "rows": [rows], "tree": [pickle.dumps(tuple(tree))]})

        def send(group: pa.Table, trees: pa.Table) -> pa.Table:
            tree = Forest(*pickle.loads(trees["tree"][0].as_py()))
            row, found = tree.leaves(unit_rows(group["vector"].combine_chunks(), width))
            return pa.table({"node": group["node"].to_numpy()[row], "leaf": group["leaf"].to_numpy()[row], "within": found})

        parts = F.ceil(F.col("rows") / PART_ROWS).cast("int")
        trees = members.where(chosen).select("leaf", "rows", "vector").groupBy("leaf").applyInArrow(fit, "leaf bigint, rows bigint, tree binary")
        trees = stored(trees, "leaf-trees").select("leaf", "tree", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
        dealt = members.select("node", "vector", "leaf", F.pmod(F.xxhash64("node"), parts).cast("int").alias("part"))
        sent = dealt.groupBy("leaf", "part").cogroup(trees.groupBy("leaf", "part")).applyInArrow(send, "node bigint, leaf bigint, within bigint")
        # Two leaves that get the same number by chance are compared as one, which changes no result.
        new = sent.groupBy("node").agg(
            F.collect_set("leaf").alias("old"), F.collect_set(F.xxhash64("leaf", "within")).alias("new")
        )
        leaves = F.array_sort(F.array_distinct(F.concat(F.array_except("leaves", "old"), "new")))
        placed = stored(placed.join(new, "node", "left").withColumn("leaves", F.coalesce(leaves, "leaves")).drop("old", "new"), "leaves")


def near_duplicate_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95, trees: int = 4
) -> DataFrame:
    """``(id_col, n_links, component_id, kept)`` for every row.

    Rows are linked when their cosine, in double precision, reaches ``threshold``. ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest id reachable, and only
    the row of that id is ``kept``. Vectors that are null, all zero or hold null or non-finite
    components link with nothing, and neither do rows without an id; those are all ``kept``. Ids are
    whole numbers. They should be unique: rows that share one may share their links.

    Equal vectors are compared once. Pairs are never written out: each leaf gives one row per
    vector, with its number of links and the smallest id it is tied to.
    """
    value = F.col(vector_col)
    whole = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    whole = F.coalesce(whole, F.lit(False)) & F.col(id_col).isNotNull()
    usable = rows.where(whole)
    keyed = stored(usable.select(F.col(id_col).cast("bigint").alias("id"), value.alias("vector"), F.xxhash64(value).alias("hash")), "vectors")
    nodes = stored(keyed.groupBy("hash", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "nodes")
    count, width = nodes.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    sample = nodes.sample(min(1.0, SAMPLE_ROWS / max(count, 1)), seed=5).select("vector").limit(SAMPLE_ROWS).toArrow()
    known = unit_rows(sample["vector"].combine_chunks(), width) if count else np.zeros((0, width))
    forest = rows.sparkSession.sparkContext.broadcast(tuple(fit_forest(known, count, threshold, trees)))

    @F.arrow_udf("array<bigint>")
    def leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = Forest(*forest.value)
        for batch in batches:
            row, leaf = trees.leaves(unit_rows(batch, width))
            order = np.lexsort((leaf, row))
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(batch)))])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(leaf[order], pa.int64()))

    placed = cut_again(stored(nodes.withColumn("leaves", leaves("vector")), "leaves"), width, threshold)
    sizes = placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.count("*").alias("rows"))
    blocks = sizes.select("leaf", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("blocks"))
    members = placed.select("*", F.explode("leaves").alias("leaf")).join(F.broadcast(blocks), "leaf")
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select(
        "leaf", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "node", "copies", "vector", "leaves",
    )

    def compare_group(group: pa.Table) -> pa.Table:
        ids = group["node"].to_numpy()
        lists = group["leaves"].combine_chunks()
        flat, at = lists.values.to_numpy()[lists.offsets[0].as_py() :], np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
        before = flat < group["leaf"][0].as_py()
        names, column = np.unique(flat[before], return_inverse=True)
        earlier = np.zeros((len(ids), len(names)), np.float32)
        earlier[at[before], column] = 1
        blocks = group["block"].to_numpy()
        if len(np.unique(blocks)) < 2 and group["low"][0].as_py() != group["high"][0].as_py():
            return pa.table({"node": ids[:0], "links": ids[:0], "tied": ids[:0]})
        vectors = unit_rows(group["vector"].combine_chunks(), width)
        links, tied = compare(ids, vectors, group["copies"].to_numpy(), blocks, earlier, threshold)
        some = (links > 0) | (tied != ids)
        return pa.table({"node": ids[some], "links": links[some], "tied": tied[some]})

    found = members.groupBy("leaf", "low", "high").applyInArrow(compare_group, "node bigint, links bigint, tied bigint")
    found = stored(found, "compared")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found, "node", "tied")
    judged = nodes.join(links, "node", "left").join(components, "node", "left").select(
        "hash", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    linked = keyed.join(judged, ["hash", "vector"]).select("id", "n_links", "component_id")
    own = F.col(id_col).cast("bigint")
    rest = rows.where(~whole).select(own, F.lit(0).cast("bigint"), F.lit(None).cast("bigint"))
    component = F.coalesce("component_id", "id")
    return linked.union(rest).select(
        F.col("id").alias(id_col), "n_links", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )


ship_by_value(__name__)
