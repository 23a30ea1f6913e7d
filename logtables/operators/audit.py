"""Reports on a log's health: positions, late records, hot keys and repeated sends.

The per-partition and per-key scans here never sort a whole topic partition or a whole hot
key in one task: running values are computed in blocks of offsets, and top-k lists are cut
in two rounds over hash-spread subgroups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OFFSET_BLOCK = 1 << 20


def prior_max(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    out: str = "prior_max",
    block: int = OFFSET_BLOCK,
) -> DataFrame:
    """Add the largest ``value`` among rows of the same ``keys`` at a smaller ``order``.

    Null for a group's first row. Rows must have distinct ``order`` within a group; rows
    with a null key or order are left out. A window
    per ``(keys, offset block)`` gives the prior maximum inside the block; a prefix over the
    per-block maxima gives the maximum of all earlier blocks.
    """
    blk = "_blk"
    d = df.withColumn(blk, F.floor(F.col(order) / F.lit(block)))
    not_null = F.col(blk).isNotNull()
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    d = d.where(not_null)
    w_in = Window.partitionBy(*keys, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local_prior", F.max(value).over(w_in))
    w_blk = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        d.groupBy(*keys, blk)
        .agg(F.max(F.greatest(F.col(value), F.col("_local_prior"))).alias("_bmax"))
        .withColumn("_block_prior", F.max("_bmax").over(w_blk))
        .drop("_bmax")
    )
    return (
        d.join(blocks, [*keys, blk])
        .withColumn(out, F.greatest("_block_prior", "_local_prior"))
        .drop(blk, "_local_prior", "_block_prior")
    )


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    ordering: list[Column],
    k: int,
    rank: str = "rank",
    spread: int = 64,
    spread_by: list[str] | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group in ``ordering``, numbered from 1 in ``rank``.

    Exact, in two rounds: each group is split into ``spread`` subgroups by a hash of
    ``spread_by`` (default: all columns), the first ``k`` of each subgroup are kept, and the
    survivors, at most ``k * spread`` per group, are ranked again. A group holding a large
    share of the rows is thus cut down by many tasks before one task ranks it.
    """
    cols = spread_by or df.columns
    sub = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(spread))
    d = df.withColumn("_sub", sub)
    w1 = Window.partitionBy(*group, "_sub").orderBy(*ordering)
    d = d.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1", "_sub")
    w2 = Window.partitionBy(*group).orderBy(*ordering)
    return d.withColumn(rank, F.row_number().over(w2)).where(F.col(rank) <= k)
