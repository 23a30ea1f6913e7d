"""Packing documents into training sequences by conflict-constrained best fit.

A bin is one training sequence. It takes no two documents of one source and no two of one group of
duplicates. Documents are dealt into groups of bounded size by a hash of their row, which spreads
hot sources and large groups of copies, and every group is packed by one task.
"""

from __future__ import annotations

from bisect import insort


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents that are packed together. It bounds a task's memory; a few bins per group stay part-full.
GROUP_ROWS = 20_000


class Bins:
    """Open bins in the order of the room they have left.

    A tree over the possible amounts of room keeps, for each span of amounts, the sources that all
    its bins hold, as a bitmap. The search for the tightest bin passes over a span at once when
    every bin in it already has the document's source.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.width = 1 << capacity.bit_length()
        self.common = [-1] * (2 * self.width)  # -1: no bin, so nothing to find
        self.by_room: dict[int, list[int]] = {}
        self.sources: list[int] = []
        self.clusters: list[int] = []

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Put a document in the tightest bin it fits and may join, or in a new one.

        Of equally tight bins, the one opened first takes it.

        ``source`` and ``cluster`` are bitmaps of one bit, or 0 where nothing can conflict.
        Returns the bin and the offset in it.
        """
        room, number = self._tightest(size, source, cluster)
        if number < 0:
            room, number = self.capacity, len(self.sources)
            self.sources.append(0)
            self.clusters.append(0)
        else:
            self.by_room[room].remove(number)
            self._update(room)
        self.sources[number] |= source
        self.clusters[number] |= cluster
        if room > size:
            insort(self.by_room.setdefault(room - size, []), number)
            self._update(room - size)
        return number, self.capacity - room

    def _update(self, room: int) -> None:
        common = -1
        for number in self.by_room[room]:
            common &= self.sources[number]
        at = room + self.width
        self.common[at] = common
        while at > 1:
            at >>= 1
            common = self.common[2 * at] & self.common[2 * at + 1]
            if self.common[at] == common:
                return
            self.common[at] = common

    def _tightest(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """The first compatible bin from ``size`` up: successors are tried until one may be joined."""
        common, at = self.common, size + self.width
        while True:
            if common[at] != -1 and (not source or not common[at] & source):
                if at < self.width:
                    at *= 2
                    continue
                for number in self.by_room[at - self.width]:
                    if not self.sources[number] & source and not self.clusters[number] & cluster:
                        return at - self.width, number
            while at & 1:  # the last of its span: go up
                at >>= 1
            if at == 0:
                return 0, -1
            at += 1


def pack_group(sizes: np.ndarray, sources: list, clusters: list, capacity: int) -> tuple[list[int], list[int]]:
    """Bins and offsets of documents no larger than ``capacity``, given from large to small."""
    bits = {source: 1 << i for i, source in enumerate(dict.fromkeys(s for s in sources if s is not None))}
    seen: dict = {}
    for cluster in clusters:
        seen[cluster] = seen.get(cluster, 0) + 1
    repeated = {c: 1 << i for i, c in enumerate(c for c, n in seen.items() if n > 1 and c is not None)}
    bins = Bins(capacity)
    placed = [bins.place(size, bits.get(s, 0), repeated.get(c, 0)) for size, s, c in zip(sizes.tolist(), sources, clusters)]
    return [number for number, _ in placed], [offset for _, offset in placed]


def pack_documents(
    docs: DataFrame, capacity: int, id_col: str = "doc_id", size_col: str = "size",
    source_col: str = "source", cluster_col: str = "cluster", apart_col: str | None = None,
) -> DataFrame:
    """``(id_col, piece, bin_id, bin_offset, piece_size)``: where every part of every document goes.

    A document larger than ``capacity`` is cut: its full pieces fill bins of their own, and the rest
    is packed like a small document. Nothing is dropped; a document of size 0 or null gets one
    piece of size 0. Null sources and clusters conflict with nothing. ``bin_id`` is a string, as
    bins are numbered within each group. Repeated rows are packed each, and so are rows without an id.
    Documents that differ in ``apart_col``, if given, never share a bin.
    """
    size = F.greatest(F.coalesce(F.col(size_col), F.lit(0)).cast("bigint"), F.lit(0).cast("bigint"))
    rows = docs.select(
        F.col(id_col).alias("id"), size.alias("size"),
        F.col(source_col).cast("string").alias("source"), F.col(cluster_col).cast("string").alias("cluster"),
        (F.col(apart_col).cast("string") if apart_col else F.lit(None).cast("string")).alias("apart"),
    )
    groups = -(-max(docs.count(), 1) // GROUP_ROWS)
    dealt = rows.withColumn("pack", F.pmod(F.xxhash64("id", "size", "cluster", F.lit("pack")), F.lit(groups)))
    id_type = docs.schema[id_col].dataType.simpleString()

    keys = ["pack", "apart"] if apart_col else ["pack"]

    def pack(group: pa.Table) -> pa.Table:
        sizes = group["size"].to_numpy()
        order = np.lexsort((np.array(group["id"].to_pylist(), object).astype(str), -(sizes % capacity)))
        full, rest = sizes // capacity, sizes % capacity
        packed = order[(rest[order] > 0) | (sizes[order] == 0)]
        sources, clusters = group["source"].to_pylist(), group["cluster"].to_pylist()
        bins, offsets = pack_group(rest[packed], [sources[i] for i in packed], [clusters[i] for i in packed], capacity)
        whole = np.repeat(np.arange(len(sizes)), full)
        piece = np.arange(len(whole)) - np.repeat(np.cumsum(full) - full, full)
        number = np.concatenate([bins, max(bins, default=-1) + 1 + np.arange(len(whole))]).astype(np.int64)
        prefix = "-".join(str(group[name][0].as_py()) for name in keys) + "-"
        return pa.table({
            "id": group["id"].take(pa.array(np.concatenate([packed, whole]).astype(np.int64))),
            "piece": np.concatenate([full[packed], piece]).astype(np.int64),
            "bin_id": pa.array([prefix + str(n) for n in number.tolist()], pa.string()),
            "bin_offset": np.concatenate([offsets, np.zeros(len(whole))]).astype(np.int64),
            "piece_size": np.concatenate([rest[packed], np.full(len(whole), capacity)]).astype(np.int64),
        })

    schema = f"id {id_type}, piece bigint, bin_id string, bin_offset bigint, piece_size bigint"
    return dealt.groupBy(*keys).applyInArrow(pack, schema).withColumnRenamed("id", id_col)
