"""Changelogs and the tables they describe.

A changelog is a log of ``(key, value)`` records in which the last value of a key is its
current row and a null value deletes the key. These operators turn a changelog into its
latest table, its compacted log, its table at an instant, its version history and per-key
summaries. Inputs are envelope DataFrames (see :mod:`logtables.sources.envelope`) or any
DataFrame with the named key, order and time columns.

Ordering is by offset within a key. Equal non-null keys share one partition, so offsets
order a key's records totally.

**Effective time.** A record's timestamp can be earlier than that of a record before it
(late or backdated updates). A record's *effective time* is the largest timestamp among its
key's records at or before its offset, so it never decreases along a key's records. A record
is current from its effective time until the effective time of the key's next record; when
the two are equal, the interval is empty and the later record wins.

**Skew.** Running values per key are computed in blocks of offsets: a window over
``(key, block)`` and a prefix over the small per-block summary. A key holding a large share
of the log is then spread over many window tasks instead of sorted in one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtables.sources.envelope import distinct_records

OFFSET_BLOCK = 1 << 20


def non_null_keys(df: DataFrame, key: str = "key") -> DataFrame:
    """Records with a non-null key; null-key records never join or group."""
    return df.where(F.col(key).isNotNull())


def latest_by_key(
    df: DataFrame,
    key: str = "key",
    order: str = "offset",
    columns: list[str] | None = None,
    keep_deletes: bool = False,
    value: str = "value",
) -> DataFrame:
    """The last record per key in ``order``; a null ``value`` deletes the key.

    With ``keep_deletes=True`` a final tombstone is kept, as a compacted topic keeps it.
    One grouped aggregate with a map-side partial step, so a hot key costs no more than
    any other. Deletes are dropped after the aggregate, never before it, or an older
    value would come back.
    """
    if columns is None:
        columns = [c for c in df.columns if c != key]
    if order not in columns:
        columns = [*columns, order]
    last = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order)).alias("_last")
    out = non_null_keys(df, key).groupBy(key).agg(last).select(key, "_last.*")
    if not keep_deletes:
        out = out.where(F.col(value).isNotNull())
    return out


def with_effective_time(
    df: DataFrame,
    key: str = "key",
    order: str | list[str] = "offset",
    time: str = "timestamp",
    block: int = OFFSET_BLOCK,
    block_of: Column | None = None,
) -> DataFrame:
    """Add ``valid_from`` (the effective time) and ``valid_to`` (the next record's).

    ``valid_to`` is null for a key's last record. Records must be distinct and have
    non-null keys; ``order`` orders a key's records. Rows are cut into blocks, by default
    ``floor(offset / block)``, or ``block_of``, which must not decrease along ``order``.
    Two windows run over ``(key, block)`` and one over the per-block summary, which is
    joined back on ``(key, block)``. The window's partitioning is reused by the join, so
    the records are shuffled once.
    """
    order = [order] if isinstance(order, str) else list(order)
    blk = "_blk"
    if block_of is None:
        block_of = F.floor(F.col(order[0]) / F.lit(block))
    r = df.withColumn(blk, block_of).where(F.col(key).isNotNull() & F.col(blk).isNotNull())
    w_in = Window.partitionBy(key, blk).orderBy(*order)
    r = r.withColumn(
        "_local_max", F.max(time).over(w_in.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_next_local_max", F.lead("_local_max").over(w_in))

    w_blk = Window.partitionBy(key).orderBy(blk)
    # Block summaries are read off the window's output (the running maximum at a block's
    # first row is that row's time), so they reuse the window's shuffle.
    first_in_block = F.min_by(F.col("_local_max"), F.struct(*[F.col(c) for c in order]))
    blocks = (
        r.groupBy(key, blk)
        .agg(F.max("_local_max").alias("_bmax"), first_in_block.alias("_bfirst"))
        .withColumn("_prior", F.max("_bmax").over(w_blk.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_first_eff", F.greatest("_prior", "_bfirst"))
        .withColumn("_next_first_eff", F.lead("_first_eff").over(w_blk))
        .select(key, blk, "_prior", "_next_first_eff")
    )
    return (
        r.join(blocks, [key, blk])
        .withColumn("valid_from", F.greatest("_prior", "_local_max"))
        .withColumn(
            "valid_to",
            F.when(
                F.col("_next_local_max").isNotNull(), F.greatest("_prior", "_next_local_max")
            ).otherwise(F.col("_next_first_eff")),
        )
        .drop(blk, "_local_max", "_next_local_max", "_prior", "_next_first_eff")
    )


def current_at(instant: Column) -> Column:
    """True for a version whose validity interval contains ``instant``."""
    return (F.col("valid_from") <= instant) & (
        F.col("valid_to").isNull() | (instant < F.col("valid_to"))
    )


def _ts(at: datetime | str | Column) -> Column:
    if isinstance(at, Column):
        return at
    return F.lit(at).cast("timestamp")


def changelog_versions(log: DataFrame, key: str = "key") -> DataFrame:
    """Distinct non-null-key records of an envelope changelog with their validity interval."""
    return with_effective_time(distinct_records(non_null_keys(log, key)), key=key)


def table_as_of(versions: DataFrame, at: datetime | str | Column, value: str = "value") -> DataFrame:
    """The table as it stood at ``at``: per key, the version current then, unless a delete.

    ``versions`` comes from :func:`changelog_versions`. Each key has at most one version
    current at an instant, so this is a filter with no shuffle of its own.
    """
    return versions.where(current_at(_ts(at)) & F.col(value).isNotNull())


def changes_between(
    versions: DataFrame,
    old: datetime | str | Column,
    new: datetime | str | Column,
    key: str = "key",
    value: str = "value",
) -> DataFrame:
    """Keys inserted, deleted or updated between two instants, with both values.

    Keys whose value bytes are equal at both instants are left out, whatever came between.
    """
    t_old, t_new = _ts(old), _ts(new)
    live = F.col(value).isNotNull()
    picked = versions.where((current_at(t_old) | current_at(t_new)) & live).select(
        key,
        F.when(current_at(t_old), F.col(value)).alias("old_value"),
        F.when(current_at(t_new), F.col(value)).alias("new_value"),
    )
    both = picked.groupBy(key).agg(
        F.first("old_value", ignorenulls=True).alias("old_value"),
        F.first("new_value", ignorenulls=True).alias("new_value"),
    )
    change = (
        F.when(F.col("old_value").isNull(), F.lit("inserted"))
        .when(F.col("new_value").isNull(), F.lit("deleted"))
        .when(F.col("old_value") != F.col("new_value"), F.lit("updated"))
    )
    return (
        both.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(key, "change", "old_value", "new_value")
    )


def key_lifecycle(records: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Per key: first and last time, record, version and delete counts, distinct values,
    and whether the key is live after its last record. ``records`` must be distinct."""
    v = F.col(value)
    return non_null_keys(records, key).groupBy(key).agg(
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count(F.lit(1)).alias("records"),
        F.count(v).alias("versions"),
        F.count_if(v.isNull()).alias("deletes"),
        F.count_distinct(v).alias("distinct_values"),
        F.max_by(v.isNotNull(), F.col("offset")).alias("live_at_end"),
    )


def merge_changelog_batch(
    table: DataFrame | None, batch: DataFrame, key: str = "key", value: str = "value"
) -> DataFrame:
    """Upsert one batch of changelog records into a stored latest-value table.

    A batch record replaces a key's row when its offset is larger, and null keys are skipped.
    A delete is stored too, as a row with a null value, and readers leave such rows out. So any
    earlier batch can be applied again without bringing a deleted key back.
    """
    columns = [key, value, "partition", "offset", "timestamp"]
    incoming = non_null_keys(batch, key).select(*columns)
    merged = incoming if table is None else table.select(*columns).unionByName(incoming)
    return latest_by_key(merged, key=key, columns=columns[1:], value=value, keep_deletes=True)


def with_previous(
    df: DataFrame, key: str = "key", order: str = "offset", value: str = "value", block: int = OFFSET_BLOCK
) -> DataFrame:
    """Add ``previous``: a struct holding the key's previous record's ``value``, or null for a
    key's first record. A null value inside the struct is a previous delete.

    The previous row is found inside the offset block by a window; a block's first row
    takes the last row of the key's previous block from a small per-block summary.
    """
    blk = "_blk"
    d = df.withColumn(blk, F.floor(F.col(order) / F.lit(block))).where(F.col(key).isNotNull())
    w = Window.partitionBy(key, blk).orderBy(order)
    d = d.withColumn("_local_prev", F.lag(F.struct(F.col(value).alias("value"))).over(w))
    w_blk = Window.partitionBy(key).orderBy(blk)
    last_of_block = (
        d.groupBy(key, blk)
        .agg(F.max_by(F.struct(F.col(value).alias("value")), F.col(order)).alias("_last"))
        .withColumn("_block_prev", F.lag("_last").over(w_blk))
        .select(key, blk, "_block_prev")
    )
    return (
        d.join(last_of_block, [key, blk])
        .withColumn("previous", F.coalesce("_local_prev", "_block_prev"))
        .drop(blk, "_local_prev", "_block_prev")
    )
