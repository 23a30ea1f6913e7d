"""The rating enrichment: rating events joined to movie versions, payloads decoded late.

Payloads of both sides are decoded only after a match, so a corrupt record that never
matches never fails or slows the job. A version that many ratings meet is decoded once per
Arrow batch, not once per rating.

Every function returns rows that keep the decode ``error`` of the matched pair (null when
both payloads decode); :func:`accepted` and :func:`quarantined` split them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtables.functions.keys import long_from_bytes
from logtables.functions.protobuf import MOVIE, RATED_MOVIE, RATING, decode_payload, encode_payload
from logtables.operators.asof import point_in_time_join, snapshot_join
from logtables.operators.changelog import changelog_versions, latest_by_key
from logtables.sources.envelope import distinct_records

ENRICHED_COLUMNS = [
    "rating_partition",
    "rating_offset",
    "rating_time",
    "movie_key",
    "id",
    "title",
    "release_year",
    "rating",
    "version_offset",
]


def rating_events(rating_log: DataFrame) -> DataFrame:
    """Distinct rating records that can match: non-null key and value."""
    return distinct_records(
        rating_log.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
            "key", "value", "partition", "offset", "timestamp"
        )
    )


def movie_table(movie_log: DataFrame) -> DataFrame:
    """The final movie table: per non-null key, the largest-offset record unless a delete."""
    return latest_by_key(movie_log, columns=["value", "partition", "offset", "timestamp"])


def decode_pairs(joined: DataFrame) -> DataFrame:
    """Decode both payloads of matched pairs, in one Python step, and name the first decode error."""
    decoded = joined.withColumns({"_m": decode_payload("movie_value", MOVIE), "_r": decode_payload("value", RATING)})
    return decoded.withColumn(
        "error",
        F.coalesce(
            F.when(F.col("_m.error").isNotNull(), F.concat(F.lit("movie:"), F.col("_m.error"))),
            F.when(F.col("_r.error").isNotNull(), F.concat(F.lit("rating:"), F.col("_r.error"))),
        ),
    )


def typed_rows(decoded: DataFrame) -> DataFrame:
    """Matched pairs in the enriched columns, plus ``error``, the rating's key and both payloads."""
    return decoded.select(
        F.col("partition").alias("rating_partition"),
        F.col("offset").alias("rating_offset"),
        F.col("timestamp").alias("rating_time"),
        long_from_bytes("key").alias("movie_key"),
        F.col("_m.id").alias("id"),
        F.col("_m.title").alias("title"),
        F.col("_m.release_year").alias("release_year"),
        F.col("_r.rating").alias("rating"),
        "version_offset",
        "error",
        "key",
        "value",
        "movie_value",
    )


TABLE_SIDE = {"value": "movie_value", "offset": "version_offset"}


def point_in_time_ratings(movie_log: DataFrame, rating_log: DataFrame) -> DataFrame:
    """Each rating with the movie version current at its time, decoded.

    Columns: the enriched columns, plus ``error``, the rating's ``key`` and ``value`` and the
    version's ``movie_value``.
    """
    versions = changelog_versions(movie_log)
    events = rating_events(rating_log)
    joined = point_in_time_join(events, versions, table_columns=TABLE_SIDE, times=rating_log)
    return typed_rows(decode_pairs(joined))


def snapshot_ratings(movie_log: DataFrame, rating_log: DataFrame) -> DataFrame:
    """Each rating with the final movie table's row for its key, decoded."""
    joined = snapshot_join(rating_events(rating_log), movie_table(movie_log), table_columns=TABLE_SIDE)
    return typed_rows(decode_pairs(joined))


def with_rejected_bytes(rows: DataFrame) -> DataFrame:
    """The enriched columns and ``error``; only rows with an error keep their key and payloads."""
    kept = [F.when(F.col("error").isNotNull(), F.col(c)).alias(c) for c in ("key", "value", "movie_value")]
    return rows.select(*ENRICHED_COLUMNS, "error", *kept)


def accepted(rows: DataFrame) -> DataFrame:
    """Rows whose matched payloads both decode."""
    return rows.where(F.col("error").isNull())


def quarantined(rows: DataFrame) -> DataFrame:
    """Matched rows set aside because a payload does not decode, with the reason."""
    return rows.where(F.col("error").isNotNull())


def rated_movie_records(typed: DataFrame) -> DataFrame:
    """Encode enriched rows as the rated-movie log: the rating's key, a RatedMovie value.

    A pair that does not decode keeps its ``error``, the rating's own bytes as ``value`` and
    the movie version's as ``movie_value``, so that it can be set aside and repaired.
    """
    encoded = encode_payload(F.struct("id", "title", "release_year", "rating"), RATED_MOVIE)
    return typed.withColumn("_encoded", encoded).select(
        "key",
        F.when(F.col("error").isNull(), F.col("_encoded")).otherwise(F.col("value")).alias("value"),
        F.col("rating_time").alias("timestamp"),
        "rating_partition",
        "rating_offset",
        "error",
        F.when(F.col("error").isNotNull(), F.col("movie_value")).alias("movie_value"),
    )
