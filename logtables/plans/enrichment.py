"""Rating enrichment jobs: ratings joined to the movie versions they saw, and reports on them.

The point-in-time join is the replay of the streaming enrichment over stored history: each
rating meets the movie version current at the rating's time. The snapshot join meets the
final table instead. Matched pairs whose payloads do not decode are set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.functions.keys import long_from_bytes, long_to_bytes
from logtables.functions.protobuf import MOVIE, RATED_MOVIE, RATING, decode_payload, encode_payload
from logtables.functions.time import utc_hour
from logtables.operators import enrichment as en
from logtables.operators.asof import by_day_keys
from logtables.operators.changelog import changelog_versions
from logtables.plans.logs import stage_ratings_by_key
from logtables.plans.movies import decoded_latest_movies, movie_log
from logtables.plans.outputs import write_with_quarantine
from logtables.session import new_work_dir
from logtables.sources.envelope import distinct_records, read_log, table_path

RATED_TOPIC = "rated-movies"


def rating_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log(spark, table_path(base_dir, "rating_log"))


def pit_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point-in-time enriched rows, with the decode error of each matched pair."""
    return en.point_in_time_ratings(movie_log(spark, base_dir), rating_log(spark, base_dir))


def pit_accepted(spark: SparkSession, base_dir: str) -> DataFrame:
    """The point-in-time enriched rows whose payloads decode."""
    return en.accepted(pit_rows(spark, base_dir)).select(*en.ENRICHED_COLUMNS)


def point_in_time_rating_join(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Every rating joined to the movie version current when it happened, as typed columns.

    Matched pairs with an undecodable payload are set aside: ``read_quarantined(spark, out)``.
    """
    rows = en.with_rejected_bytes(pit_rows(spark, base_dir))
    return write_with_quarantine(spark, rows, "point-in-time-join", out).select(*en.ENRICHED_COLUMNS)


def snapshot_rating_join(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Every rating joined to the final movie table, ignoring when versions arrived.

    Matched pairs with an undecodable payload are set aside: ``read_quarantined(spark, out)``.
    """
    rows = en.snapshot_ratings(movie_log(spark, base_dir), rating_log(spark, base_dir))
    return write_with_quarantine(spark, en.with_rejected_bytes(rows), "snapshot-join", out).select(*en.ENRICHED_COLUMNS)


def enrich_ratings_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enrichment against the final table, typed, with undecodable matches quarantined."""
    return snapshot_rating_join(spark, base_dir).select(
        "rating_partition", "rating_offset", "movie_key", "id", "title", "release_year", "rating"
    )


def enrich_ratings_replay(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Replay the whole rating log against the movie changelog and write the rated-movie log.

    The log is written in the envelope schema; each record keeps its rating's key, time,
    partition and offset, so the output stays partitioned like the input. Matched pairs with an
    undecodable payload keep both payloads' own bytes: ``read_quarantined(spark, out)``.
    """
    return write_rated_log(spark, pit_rows(spark, base_dir), out)


def enrich_staged_ratings(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """The replay's rated-movie log, made from ratings staged by key.

    Staging gives the ratings new partitions and offsets; the result names their source ones, so
    it equals the replay's and shows that staging loses and changes nothing.
    """
    staged = stage_ratings_by_key(spark, base_dir).select(
        "key", "value", F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"), "timestamp"
    )
    return write_rated_log(spark, en.point_in_time_ratings(movie_log(spark, base_dir), staged), out)


def write_rated_log(spark: SparkSession, rows: DataFrame, out: str | None = None) -> DataFrame:
    """Write enriched rows as the rated-movie log, undecodable pairs aside; returns its records."""
    rated = en.rated_movie_records(rows).select(
        "key",
        "value",
        F.lit(RATED_TOPIC).alias("topic"),
        F.col("rating_partition").alias("partition"),
        F.col("rating_offset").alias("offset"),
        "timestamp",
        "error",
        "movie_value",
    )
    return rated_log_view(write_with_quarantine(spark, rated, "rated-movie-log", out))


def restate_rated_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corrections to the published rated-movie log under the final movie table.

    Published records carry the movie version of their time. A rating is ``added`` when only the
    final table has a movie for it, ``withdrawn`` (a null value) when only the version of its time
    did, and ``updated`` when the movie's fields differ. The corrections are written as a log whose
    partition and offset are the rating's.
    """
    movies, ratings = movie_log(spark, base_dir), rating_log(spark, base_dir)
    position = ["rating_partition", "rating_offset"]
    movie = F.struct("id", "title", "release_year")
    published = en.accepted(en.point_in_time_ratings(movies, ratings)).select(
        *position, F.struct("key", "rating_time").alias("old"), movie.alias("old_movie")
    )
    current = en.accepted(en.snapshot_ratings(movies, ratings)).select(
        *position, F.struct("key", "rating_time").alias("new"), movie.alias("new_movie"), "rating"
    )
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn")
        .when(F.col("old_movie") != F.col("new_movie"), "updated")
    )
    changed = published.join(current, position, "full").withColumn("change", change).where("change IS NOT NULL")
    value = encode_payload(F.struct("new_movie.*", "rating"), RATED_MOVIE)
    log = changed.select(
        F.coalesce("new.key", "old.key").alias("key"),
        F.when(F.col("new").isNotNull(), value).alias("value"),
        F.lit(RATED_TOPIC).alias("topic"),
        F.col("rating_partition").alias("partition"),
        F.col("rating_offset").alias("offset"),
        F.coalesce("new.rating_time", "old.rating_time").alias("timestamp"),
        "change",
    )
    path = new_work_dir(spark, "rated-movie-corrections")
    log.write.parquet(path)
    return rated_log_view(spark.read.schema(log.schema).parquet(path), "change")


def rated_log_view(log: DataFrame, *more: str) -> DataFrame:
    """The rated-movie log's records in the enrichment's output columns."""
    return log.select(
        "key",
        "value",
        "timestamp",
        F.col("partition").alias("rating_partition"),
        F.col("offset").alias("rating_offset"),
        *more,
    )


def decode_rated_movie_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode the rated-movie log written by the replay back into typed columns."""
    log = enrich_ratings_replay(spark, base_dir)
    d = log.withColumn("m", decode_payload("value", RATED_MOVIE))
    return d.select(
        "rating_partition",
        "rating_offset",
        F.col("m.id").alias("id"),
        F.col("m.title").alias("title"),
        F.col("m.release_year").alias("release_year"),
        F.col("m.rating").alias("rating"),
    )


def encode_rated_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode the point-in-time enrichment's rows as RatedMovie payloads keyed by movie key."""
    rows = pit_accepted(spark, base_dir)
    value = encode_payload(F.struct("id", "title", "release_year", "rating"), RATED_MOVIE)
    return rows.select(
        "rating_partition",
        "rating_offset",
        long_to_bytes("movie_key").alias("key"),
        value.alias("value"),
    )


def join_miss_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating the point-in-time enrichment drops, with the first reason that applies.

    One left join of the ratings against the key's versions plus one "before the first
    version" interval per key, so every rating meets at most one row.
    """
    ratings = distinct_records(
        rating_log(spark, base_dir).select("key", "value", "partition", "offset", "timestamp")
    )
    versions = changelog_versions(movie_log(spark, base_dir)).where(
        F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))
    )
    first = versions.groupBy("key").agg(F.min("valid_from").alias("valid_to")).select(
        "key", F.lit(None).cast("timestamp").alias("valid_from"), "valid_to", F.lit("before").alias("kind"),
        F.lit(None).cast("binary").alias("table_value"),
    )
    spans = versions.select(
        "key",
        "valid_from",
        "valid_to",
        F.when(F.col("value").isNull(), F.lit("deleted")).otherwise(F.lit("live")).alias("kind"),
        F.col("value").alias("table_value"),
    ).unionByName(first)
    s = spans.select(
        F.col("key").alias("_vkey"), F.col("valid_from").alias("_vfrom"), F.col("valid_to").alias("_vto"),
        "kind", "table_value",
    )
    t = F.col("timestamp")
    inside = (F.col("_vfrom").isNull() | (t >= F.col("_vfrom"))) & (F.col("_vto").isNull() | (t < F.col("_vto")))
    # Key and day form the join key, as in the point-in-time join; null-key and null-time
    # ratings simply meet no span.
    ratings, s, same_day = by_day_keys(ratings, s, "key", "timestamp", rating_log(spark, base_dir))
    joined = ratings.join(s, same_day & inside, "left").drop("_eday", "_vday")
    decodable = (
        decode_payload(
            F.when(F.col("kind") == "live", F.col("table_value")), MOVIE
        ).getField("error").isNull()
        & decode_payload(F.when(F.col("kind") == "live", F.col("value")), RATING).getField("error").isNull()
    )
    reason = (
        F.when(F.col("key").isNull(), F.lit("null_key"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("kind").isNull(), F.lit("unknown_key"))
        .when(F.col("kind") == "before", F.lit("before_first_version"))
        .when(F.col("kind") == "deleted", F.lit("deleted"))
        .when(~decodable, F.lit("undecodable"))
    )
    return joined.select(
        "partition",
        "offset",
        "timestamp",
        long_from_bytes("key").alias("movie_key"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def finite(c: str) -> F.Column:
    x = F.col(c)
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def movie_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per movie, count and describe the ratings that matched a live movie version."""
    rows = pit_accepted(spark, base_dir)
    fr = F.when(finite("rating"), F.col("rating"))
    per_movie = rows.groupBy("movie_key").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count(fr).alias("scored"),
        F.avg(fr).alias("mean_rating"),
        F.min(fr).alias("min_rating"),
        F.max(fr).alias("max_rating"),
    )
    titles = (
        decoded_latest_movies(spark, base_dir)
        .select(long_from_bytes("key").alias("movie_key"), F.col("m.title").alias("title"))
        .where(F.col("movie_key").isNotNull())
    )
    return per_movie.join(titles, "movie_key", "left").select(
        "movie_key", "title", "ratings", "scored", "mean_rating", "min_rating", "max_rating"
    )


def top_movies_by_average(spark: SparkSession, base_dir: str, top: int = 20, min_scored: int = 50) -> DataFrame:
    """The best-rated movies with at least ``min_scored`` finite ratings, ranked."""
    summary = movie_rating_summary(spark, base_dir).where(F.col("scored") >= min_scored)
    ordering = [F.col("mean_rating").desc(), F.col("scored").desc(), F.col("movie_key").asc()]
    best = summary.orderBy(*ordering).limit(top)
    from pyspark.sql import Window

    return best.select(
        F.row_number().over(Window.orderBy(*ordering)).alias("rank"),
        "movie_key",
        "title",
        "scored",
        "mean_rating",
    )


def ratings_by_release_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched ratings counted and averaged by the release decade of the version they met."""
    rows = pit_accepted(spark, base_dir)
    decade = (F.col("release_year") - F.pmod(F.col("release_year"), F.lit(10))).alias("decade")
    return rows.groupBy(decade).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg(F.when(finite("rating"), F.col("rating"))).alias("mean_rating"),
    )


def hourly_rating_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating records per UTC hour of event time, and how many the enrichment matched."""
    records = distinct_records(rating_log(spark, base_dir).select("topic", "partition", "offset", "timestamp"))
    per_hour = records.groupBy(utc_hour("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("records"))
    matched = (
        pit_accepted(spark, base_dir)
        .groupBy(utc_hour("rating_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("matched"))
    )
    return per_hour.join(matched, "hour", "left").select(
        "hour", "records", F.coalesce("matched", F.lit(0)).alias("matched")
    )
