"""Near-duplicate documents by SimHash: fingerprints, and links between fingerprints few bits apart.

Pairs within ``max_bits`` differing bits are found by a generalised pigeonhole rule. The bits are
cut into parts, and each part gets its own threshold, so that the thresholds add up to
``max_bits - parts + 1``. Two fingerprints within ``max_bits`` then agree up to the threshold in at
least one part, so probing every part finds every pair. Which bits go together, how many parts
there are and which part gets which threshold is decided from estimated candidate counts.
"""

from __future__ import annotations

import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtables.operators.components import connected_components
from logtables.session import stored

BITS = 64
#: Fingerprints looked at to plan the search. The plan changes only the cost, never the result.
PLAN_SAMPLE = 2048
_SHINGLES_AT_ONCE = 1 << 18


class Part(NamedTuple):
    """Bits of the fingerprint (0 is the lowest) and how many of them may differ."""

    bits: tuple[int, ...]
    threshold: int


def fingerprint(text: bytes, words: int = 3) -> int:
    """The SimHash of a UTF-8 text over its word shingles.

    A-Z is lower-cased, and words are separated by ASCII white space. A bit is 1 if more than
    half of the shingles' XXH64 hashes (seed 42) have it set; a text without words gives 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    count = max(1, len(tokens) - words + 1)
    starts, ends = (ends - lengths)[:count], ends[-count:]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, _SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + _SHINGLES_AT_ONCE].tolist(), ends[at : at + _SHINGLES_AT_ONCE].tolist())
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], 42) for a, b in spans])
        octets = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int = 3) -> DataFrame:
    """``(id_col, fingerprint)`` with the fingerprint as a signed 64-bit number. Null text is empty."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.large_binary())
        prints = np.fromiter((fingerprint(x.as_py() or b"", words) for x in raw), np.uint64, len(raw))
        return pa.array(prints.view(np.int64))

    return docs.select(id_col, simhash(F.col(text_col).cast("string")).alias("fingerprint"))


def plan_parts(sample: np.ndarray, rows: int, max_bits: int) -> list[Part]:
    """Parts and thresholds with the lowest estimated cost for ``rows`` different fingerprints."""
    bits = (sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    plans = [_allocate(_group_bits(bits, n), sample, rows, max_bits) for n in range(1, max_bits + 2)]
    return min(plans, key=lambda plan: plan[0])[1]


def _group_bits(bits: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Equal parts, each filled with the bits most correlated with those it already has."""
    centred = bits.astype(float) - bits.mean(axis=0) if len(bits) else np.zeros((1, BITS))
    spread = np.sqrt((centred**2).sum(axis=0))
    related = np.abs(centred.T @ centred) / np.maximum(np.outer(spread, spread), 1e-9)
    free, groups = set(range(BITS)), []
    for left in range(parts, 0, -1):
        group = [min(free)]
        free.discard(group[0])
        for _ in range(math.ceil((len(free) + 1) / left) - 1):
            group.append(max(sorted(free), key=lambda bit: related[bit, group].sum()))
            free.discard(group[-1])
        groups.append(tuple(sorted(group)))
    return groups


def _allocate(groups: list[tuple[int, ...]], sample: np.ndarray, rows: int, max_bits: int) -> tuple[float, list[Part]]:
    """Dynamic programming over the parts: the cheapest thresholds with the sum that finds all pairs."""
    total = max_bits - len(groups) + 1
    best: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}
    for group in groups:
        costs = _costs(group, sample, rows, max_bits)
        options: dict[int, tuple[float, list[Part]]] = {}
        for (used, (cost, parts)), threshold in itertools.product(best.items(), costs):
            offer = (cost + costs[threshold], [*parts, Part(group, threshold)])
            if used + threshold not in options or offer[0] < options[used + threshold][0]:
                options[used + threshold] = offer
        best = options
    cost, parts = best[total]
    return cost, [part for part in parts if part.threshold >= 0]


def _costs(group: tuple[int, ...], sample: np.ndarray, rows: int, max_bits: int) -> dict[int, float]:
    """Rows sent plus candidates expected, by threshold; -1 leaves the part out."""
    own = sample & _mask(group)
    apart = np.bincount(np.bitwise_count(own[:, None] ^ own[None]).ravel(), minlength=BITS + 1)
    apart[0] -= len(own)
    pairs = max(1, len(own) * (len(own) - 1))
    costs, near, ball = {-1: 0.0}, 0.0, 0
    for threshold in range(max_bits + 1):
        near += apart[threshold] / pairs
        ball += math.comb(len(group), threshold)
        chance = max(near, ball / 2.0 ** len(group))
        costs[threshold] = rows * (1.0 + ball) + rows * rows / 2 * chance
    return costs


def _mask(group: tuple[int, ...]) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in group))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def linked_fingerprints(prints: DataFrame, parts: list[Part], max_bits: int) -> DataFrame:
    """Pairs ``(a, b)`` of ids whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` holds one ``(node, fingerprint)`` per different fingerprint. One side of the join
    sends each part's value, the other every value within the part's threshold of it. The exact
    distance is tested inside the join, so candidates never become rows.
    """
    exact, near = [], []
    for number, part in enumerate(parts):
        mask = _signed(int(_mask(part.bits)))
        flips = [
            _signed(sum(1 << bit for bit in chosen))
            for size in range(part.threshold + 1)
            for chosen in itertools.combinations(part.bits, size)
        ]
        value = F.col("fingerprint").bitwiseAND(F.lit(mask))
        exact.append(F.struct(F.lit(number).alias("part"), value.alias("value")))
        near += [F.struct(F.lit(number).alias("part"), value.bitwiseXOR(F.lit(flip)).alias("value")) for flip in flips]
    left = prints.select(F.col("node").alias("a"), F.col("fingerprint").alias("fa"), F.inline(F.array(*exact)))
    right = prints.select(F.col("node").alias("b"), F.col("fingerprint").alias("fb"), F.inline(F.array(*near)))
    close = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= max_bits
    joined = left.join(right, (left.part == right.part) & (left.value == right.value) & close & (F.col("a") < F.col("b")))
    return joined.select("a", "b")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every document.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the smallest id reachable over links. Equal fingerprints are one node of
    the graph, so a large group of copies costs no more than one document. Null and empty texts
    have fingerprint 0 and are linked like any others. Repeated ids are one document's. A row without
    an id joins the rows of its own fingerprint; where none of them has an id, ``component_id`` is null.
    """
    prints = stored(with_fingerprints(docs, id_col, text_col, words), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("node")), "nodes")
    rows = nodes.count()
    sample = nodes.sample(min(1.0, 2 * PLAN_SAMPLE / max(rows, 1)), seed=1).select("fingerprint").limit(PLAN_SAMPLE)
    known = np.array([row[0] for row in sample.collect()], np.int64).view(np.uint64)
    links = linked_fingerprints(nodes, plan_parts(known, rows, max_bits), max_bits)
    grouped = nodes.join(connected_components(links), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(grouped, "fingerprint").select(id_col, "fingerprint", "component_id")
