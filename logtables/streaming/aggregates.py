"""Totals and latest tables over logs read as streams.

A total adds up, so a micro-batch is aggregated by itself and its sums are added to the stored ones
of the same keys (:func:`run_totals`). What a stream remembers is the published table and one bitmap
for each block of offsets, which tells replayed copies of any age (see
:mod:`logtables.operators.offsets`). Nothing expires, and no late record is dropped.

The aggregates take any DataFrame of distinct records with the log columns, so the same functions
give the whole table in batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logtables.functions.keys import long_from_bytes, valid_long_bytes
from logtables.functions.protobuf import RATING, decode_payload
from logtables.functions.time import floor_time
from logtables.operators.counting import count_words, explode_tokens, with_tokens
from logtables.operators.offsets import BLOCK, SEEN_SCHEMA, merged_offsets, new_records, seen_offsets
from logtables.streaming.sinks import StoredChanges, at_once, run_batches


def stored_offsets(spark: SparkSession, root: str) -> StoredChanges:
    """The offsets that a stream with its files in ``root`` has read."""
    return StoredChanges(spark, f"{root}/offsets", StructType.fromDDL(SEEN_SCHEMA), BLOCK, merge=merged_offsets)


def word_counts(text_log: DataFrame) -> DataFrame:
    """Occurrences per word of a text log."""
    records = text_log.where(F.col("value").isNotNull())
    return count_words(explode_tokens(with_tokens(records.select("value")).select("tokens")))


def windowed_word_counts(text_log: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Occurrences per (window start, word) in tumbling windows of event time."""
    records = text_log.where(F.col("value").isNotNull())
    tokens = explode_tokens(with_tokens(records.select("timestamp", "value")).select("timestamp", "tokens"))
    return tokens.groupBy(floor_time("timestamp", window_seconds).alias("window_start"), "word").agg(
        F.count(F.lit(1)).alias("count")
    )


def rating_windows(rating_log: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Per movie and event-time window: valid ratings, and the sum and count of finite ones."""
    records = rating_log.where(valid_long_bytes("key") & F.col("value").isNotNull())
    d = records.withColumn("m", decode_payload("value", RATING)).where(F.col("m.error").isNull())
    r = F.col("m.rating")
    finite = ~F.isnan(r) & (F.abs(r) != F.lit(float("inf")))
    return d.groupBy(
        long_from_bytes("key").alias("movie_key"), floor_time("timestamp", window_seconds).alias("window_start")
    ).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.sum(F.when(finite, r)).alias("rating_sum"),
        F.count(F.when(finite, r)).alias("scored"),
    )


def run_totals(
    log: DataFrame, totals: Callable[[DataFrame], DataFrame], keys: list[str], root: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start keeping ``totals`` of a streaming log: sums per ``keys``, published after every micro-batch.

    ``totals`` maps distinct records to one row per key whose other columns can be added up. The
    published table is :func:`stored_totals` of the same arguments.
    """
    spark = log.sparkSession
    published, offsets = stored_totals(log, totals, keys, root), stored_offsets(spark, root)

    def add(batch: DataFrame, batch_id: int) -> None:
        new = totals(new_records(batch, offsets.rows(before=batch_id)))
        before = published.rows(before=batch_id)
        sums = [c for c in new.columns if c not in keys]
        known = before.select(*keys, *(F.col(c).alias(f"known_{c}") for c in sums))
        total = [F.when(F.col(c).isNull(), F.col(f"known_{c}")).otherwise(F.col(c) + F.coalesce(f"known_{c}", F.lit(0))) for c in sums]
        changed = new.join(known, keys, "left").select(*keys, *(t.alias(c) for t, c in zip(total, sums)))
        at_once(lambda: published.write(changed, batch_id), lambda: offsets.write(seen_offsets(batch), batch_id))

    return run_batches(log, add, f"{root}/checkpoint", trigger)


def stored_totals(log: DataFrame, totals: Callable[[DataFrame], DataFrame], keys: list[str], root: str) -> StoredChanges:
    """The table that :func:`run_totals` publishes in ``root``."""
    return StoredChanges(log.sparkSession, f"{root}/changelog", totals(log).schema, keys)


def latest_table_updates(changelog: DataFrame) -> DataFrame:
    """Per non-null key, its largest-offset record; a delete is published as a null value."""
    keyed = changelog.where(F.col("key").isNotNull())
    last = F.max_by(F.struct("value", "partition", "offset", "timestamp"), F.col("offset"))
    return keyed.groupBy("key").agg(last.alias("_last")).select("key", "_last.*")
