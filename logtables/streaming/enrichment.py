"""The live rating enrichment: ratings stream in and meet the movie table as it is now.

Both logs are read as streams. The stream keeps, per key, the current movie version (its payload,
offset and the key's effective time):

* a movie record newer than the stored version (larger offset) replaces it; a null value
  makes the key absent; replayed older records are ignored;
* a rating emits one row when the key has a live version and nothing otherwise. It never
  waits, and a later movie update never revises or retracts an output row.

Within a micro-batch, a key's records are processed in the order (effective time, movie before
rating, partition, offset), the version stored by earlier batches coming first. Across micro-batches,
records are processed in arrival order. When every record arrives in that order, or the whole backlog
is one micro-batch, the output equals the point-in-time replay of :mod:`logtables.operators.asof`.

**Large micro-batches.** A stream may get a whole stored log at once, or much of it. Its records are dealt
to tasks whose number follows their size.

**Hot keys.** The ratings of a key that has many of them in a micro-batch are spread over sub-keys,
and its few movie records are copied to each. So one task matches about ``KEY_ROWS`` ratings of a key,
whatever the key's share. Payloads stay bytes here and are decoded after a match.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logtables.operators.offsets import offset_blocks, seen_offsets, unseen_records
from logtables.sources.envelope import ENVELOPE_COLUMNS, more_tasks_for
from logtables.streaming.aggregates import stored_offsets
from logtables.streaming.sinks import StoredChanges, at_once, finished_once, run_batches

MOVIE_SIDE = 0
RATING_SIDE = 1
#: Ratings of one key that a task matches at a time, about.
KEY_ROWS = 200_000

# A null value is a deleted movie; eff_us is the largest timestamp of the key's records so far.
STATE_SCHEMA = "key binary, offset bigint, eff_us bigint, value binary"

_BEFORE_ALL = -(1 << 63)


def current_versions(movie_log: DataFrame) -> DataFrame:
    """Each key's current version from movie records: the one with the largest offset.

    Of a stored changelog, this is the table that a live join can start from (``seed``).
    """
    keyed = movie_log.where(F.col("key").isNotNull())
    last = keyed.groupBy("key").agg(
        F.max_by(F.struct("value", "offset"), "offset").alias("_last"),
        F.max(F.unix_micros("timestamp")).alias("eff_us"),
    )
    return last.select("key", "_last.offset", "eff_us", "_last.value")


def merged_versions(versions: DataFrame) -> DataFrame:
    """Each key's current version from those of several parts of a changelog."""
    last = F.max_by(F.struct("value", "offset"), "offset").alias("_last")
    return versions.groupBy("key").agg(last, F.max("eff_us").alias("eff_us")).select("key", "_last.offset", "eff_us", "_last.value")


def match_batch(
    known: DataFrame, movies: DataFrame, ratings: DataFrame, key_rows: int = KEY_ROWS, tasks: int | None = None
) -> DataFrame:
    """The ratings of a micro-batch that have a live movie version, with its offset and payload.

    ``known`` holds the versions of earlier micro-batches, ``movies`` and ``ratings`` the batch's records,
    copies included; a rating matches once. The few movie records get their times first, so that all records
    of a sub-key are sorted only once, into processing order, by ``tasks`` tasks if given.
    """
    # Keys with more than half of key_rows ratings: a broadcast of at most two rows for each key_rows.
    asked = ratings.groupBy("key").agg(F.ceil(F.count("*") * 2 / F.lit(key_rows)).cast("int").alias("parts"))
    hot = F.broadcast(asked.where("parts > 1"))
    stored = known.select("key", F.lit(True).alias("stored"), "value", F.lit(None).cast("int").alias("partition"), "offset", "eff_us")
    arrived = movies.where(F.col("key").isNotNull()).select(
        "key", F.lit(False).alias("stored"), "value", "partition", "offset", F.unix_micros("timestamp").alias("eff_us")
    )
    versions = _in_effect(stored.unionByName(arrived).join(asked, "key")).select(
        "key", "value", "partition", "offset", "at",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(MOVIE_SIDE).alias("side"),
    )
    events = ratings.join(hot, "key", "left").select(
        "key", "value", "partition", "offset", F.unix_micros("timestamp").alias("at"),
        F.pmod(F.xxhash64("partition", "offset"), F.coalesce("parts", F.lit(1))).cast("int").alias("part"),
        F.lit(RATING_SIDE).alias("side"),
    )
    records = versions.unionByName(events)
    if tasks:
        records = records.repartition(tasks, "key", "part")
    in_turn = Window.partitionBy("key", "part").orderBy("at", "side", "partition", "offset")
    movie = F.col("side") == MOVIE_SIDE
    position = F.struct("side", "partition", "offset")
    ordered = records.withColumns({
        "version": F.last(F.when(movie, F.struct("value", "offset")), ignorenulls=True).over(in_turn.rowsBetween(Window.unboundedPreceding, 0)),
        "copy": F.coalesce(F.lag(position).over(in_turn) == position, F.lit(False)),  # copies have equal times too
    })
    return ordered.where(~movie & ~F.col("copy") & F.col("version.value").isNotNull()).select(
        "key", "value", "partition", "offset", F.timestamp_micros("at").alias("timestamp"),
        F.col("version.offset").alias("version_offset"), F.col("version.value").alias("movie_value"),
    )


def _in_effect(versions: DataFrame) -> DataFrame:
    """Movie versions with ``at``, from when they count: stored ones from the start, replayed older ones never."""
    own = Window.partitionBy("key")
    read = own.orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    timed = versions.withColumns({
        "at": F.when(F.col("stored"), _BEFORE_ALL).otherwise(F.max("eff_us").over(read)),
        "known_offset": F.max(F.when(F.col("stored"), F.col("offset"))).over(own),
    })
    return timed.where(F.col("stored") | F.col("known_offset").isNull() | (F.col("offset") > F.col("known_offset")))


def run_live_join(
    movie_log: DataFrame, rating_log: DataFrame, root: str, write: Callable[[DataFrame, int], None],
    trigger: dict | None = None, seed: DataFrame | None = None, key_rows: int = KEY_ROWS,
) -> StreamingQuery:
    """Start joining streaming ratings to the movie table as it changes.

    ``write`` gets the matches of each micro-batch (:func:`match_batch`) and the batch's number; when a
    batch runs again after a crash cut it short, it gets the same matches again. ``seed`` (from
    :func:`current_versions`) is the table to start from. The stream keeps its files in ``root``.
    """
    spark = movie_log.sparkSession
    table = StoredChanges(spark, f"{root}/movies", StructType.fromDDL(STATE_SCHEMA), ["key"], merge=merged_versions)
    offsets = stored_offsets(spark, root)
    sides = {MOVIE_SIDE: movie_log.where("key IS NOT NULL"), RATING_SIDE: rating_log.where("key IS NOT NULL AND value IS NOT NULL")}
    movies, ratings = [log.select(*ENVELOPE_COLUMNS, F.lit(side).alias("side")) for side, log in sides.items()]

    def enrich(batch: DataFrame, batch_id: int) -> None:
        movies, ratings = batch.where(F.col("side") == MOVIE_SIDE), batch.where(F.col("side") == RATING_SIDE)
        read_before = offsets.rows(before=batch_id, of=offset_blocks(ratings))
        known, new = table.rows(before=batch_id), unseen_records(ratings, read_before)
        if seed is not None:
            known = merged_versions(known.unionByName(seed))
        at_once(
            lambda: write(match_batch(known, movies, new, key_rows, more_tasks_for(batch)), batch_id),
            lambda: table.write(current_versions(movies), batch_id),
            lambda: offsets.write(seen_offsets(ratings), batch_id),
        )

    checkpoint = f"{root}/checkpoint"
    return run_batches(movies.unionByName(ratings), finished_once(spark, enrich, checkpoint), checkpoint, trigger)
