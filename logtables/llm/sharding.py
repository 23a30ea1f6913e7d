"""Sharding by a k-d tree over document metadata.

The tree starts with all documents in one node. Every node that is due more than one shard is cut
in two along its widest metadata dimension, at a weighted median, so that each side gets the bytes
of its share of the shards. Medians are found for all nodes of a level at once, by summing bytes
over ever finer intervals, so no task sorts or holds a node's documents. Only the cuts, at most one
per shard, pass through the session's own process.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtables.session import stored

#: A coordinate has 16 bits of value and 20 bits that tell equal values apart, read 12 at a time.
VALUE_BITS, TIE_BITS, STEP_BITS = 16, 20, 12
#: Documents numbered by one task.
SLOT_ROWS = 1_000_000


def category(value: Column) -> Column:
    """A dimension for names: equal ones lie together, in no special order; null lies first."""
    return F.when(value.isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(value), F.lit((1 << VALUE_BITS) - 1)) + 1)


def magnitude(value: Column) -> Column:
    """A dimension for counts and sizes, on a logarithmic scale; null counts as 0."""
    scaled = F.log2(1 + F.greatest(F.coalesce(value.cast("double"), F.lit(0.0)), F.lit(0.0))) * (1 << (VALUE_BITS - 6))
    return F.least(F.floor(scaled), F.lit((1 << VALUE_BITS) - 1))


def kd_shards(
    docs: DataFrame, shards: int, id_col: str, size_col: str, dimensions: dict[str, Column], carry: tuple[str, ...] = ()
) -> DataFrame:
    """``(id_col, size_col, shard)`` and the ``carry`` columns, in shards 0 to ``shards - 1`` of nearly equal bytes.

    ``dimensions`` are built with ``category`` and ``magnitude``. Documents that agree in a
    dimension can still be cut there, by a hash of their id. A size of null counts as 0. Repeated
    rows share a shard, rows without an id are cut by value alone, and an empty table gives no rows.
    """
    names = list(dimensions)
    carried = [f"carried{i}" for i in range(len(carry))]
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(size_col), F.lit(0)).cast("bigint").alias("size"),
        *(value.cast("bigint").alias(f"at{i}") for i, value in enumerate(dimensions.values())),
        *(F.col(name).alias(held) for name, held in zip(carry, carried)),
        F.lit(0).alias("first"), F.lit(shards).alias("due"),
    )
    rows = stored(rows, "shards")
    for _ in range(math.ceil(math.log2(max(shards, 1)))):
        cuts = F.broadcast(_cuts(rows, len(names)))
        low = F.floor(F.col("due") / 2)
        beyond = F.coalesce(_coordinate(F.col("dimension"), len(names)) >= F.col("cut"), F.lit(False))
        rows = rows.join(cuts, "first", "left").select(
            "id", "size", *(f"at{i}" for i in range(len(names))), *carried,
            F.when(beyond, F.col("first") + low).otherwise(F.col("first")).cast("int").alias("first"),
            F.when(F.col("due") < 2, F.col("due")).when(beyond, F.col("due") - low).otherwise(low).cast("int").alias("due"),
        )
        rows = stored(rows, "shards")
    kept = (F.col(held).alias(name) for name, held in zip(carry, carried))
    return rows.select(F.col("id").alias(id_col), F.col("size").alias(size_col), F.col("first").alias("shard"), *kept)


def _coordinate(dimension: Column, count: int) -> Column:
    """A row's place along a dimension: its value, then a hash of its id."""
    value = F.coalesce(*(F.when(dimension == i, F.col(f"at{i}")) for i in range(count)))
    tie = F.pmod(F.xxhash64("id", dimension), F.lit(1 << TIE_BITS))
    return F.shiftleft(value, TIE_BITS).bitwiseOR(tie)


def _cuts(rows: DataFrame, count: int) -> DataFrame:
    """``(first, dimension, cut)`` for every node that is due more than one shard."""
    open_rows = rows.where("due > 1")
    widths = [F.struct((F.max(f"at{i}") - F.min(f"at{i}")).alias("width"), F.lit(-i).alias("order")) for i in range(count)]
    widest = F.greatest(*widths) if count > 1 else widths[0]
    cuts = open_rows.groupBy("first").agg(
        (-widest["order"]).alias("dimension"),
        (F.sum("size") * F.floor(F.first("due") / 2) / F.first("due")).cast("double").alias("wanted"),
    ).withColumn("cut", F.lit(0).cast("bigint"))
    for left in range(VALUE_BITS + TIE_BITS - STEP_BITS, -1, -STEP_BITS):
        cuts = _gathered(cuts)
        place = _coordinate(F.col("dimension"), count)
        inside = F.shiftright(place, left + STEP_BITS) == F.shiftright("cut", left + STEP_BITS)
        sums = (
            open_rows.join(F.broadcast(cuts), "first").where(inside)
            .groupBy("first", F.shiftleft(F.shiftright(place, left), left).alias("cell")).agg(F.sum("size").alias("bytes"))
        )
        before = Window.partitionBy("first").orderBy("cell")
        running = sums.withColumn("upto", F.sum("bytes").over(before)).join(cuts, "first")
        # The cell in which the wanted bytes are reached, or the last one. The finest cell is taken
        # to the side that comes nearer to what is wanted.
        rest = F.col("wanted") - F.col("upto") + F.col("bytes")
        nearer = (2 * rest > F.col("bytes")) if left == 0 else F.lit(False)
        chosen = running.groupBy("first", "dimension").agg(
            F.min_by(
                F.struct(rest.alias("wanted"), F.when(nearer, F.col("cell") + 1).otherwise(F.col("cell")).alias("cut")),
                F.struct(F.col("upto") < F.col("wanted"), F.when(F.col("upto") < F.col("wanted"), -F.col("cell")).otherwise(F.col("cell"))),
            ).alias("next")
        )
        cuts = chosen.select("first", "dimension", "next.wanted", "next.cut")
    return _gathered(cuts.select("first", "dimension", "cut"))


def _gathered(cuts: DataFrame) -> DataFrame:
    """The cuts worked out so far, at most one per shard, as a table of known size."""
    return cuts.sparkSession.createDataFrame(cuts.toArrow(), cuts.schema)


def with_slots(rows: DataFrame, shard_col: str = "shard", id_col: str = "doc_id", slot_col: str = "slot") -> DataFrame:
    """Number each shard's rows from 0 without gaps.

    Rows are numbered within blocks by a hash of the id, and each block starts where the one
    before it ends, so that a shard of any size is numbered by many tasks.
    """
    blocks = F.lit(1 + rows.count() // SLOT_ROWS)
    held = rows.select(
        F.struct("*").alias("row"), F.col(shard_col).alias("shard"), F.col(id_col).alias("id"),
        F.pmod(F.xxhash64(id_col), blocks).alias("block"),
    )
    sizes = held.groupBy("shard", "block").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("block")
    starts = sizes.select("shard", "block", (F.sum("rows").over(before) - F.col("rows")).alias("start"))
    own = F.row_number().over(Window.partitionBy("shard", "block").orderBy("id"))
    return held.withColumn("own", own - 1).join(starts, ["shard", "block"]).select(
        "row.*", (F.col("start") + F.col("own")).alias(slot_col)
    )
