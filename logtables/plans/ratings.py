"""Jobs over valid ratings: running averages, windows, sessions, decay, bursts, samples and
approximate statistics.

A valid rating is a distinct rating record with an 8-byte key and a non-null value that
decodes as a Rating; ``movie_key`` is the key read as a long.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtables.functions.keys import long_from_bytes, valid_long_bytes
from logtables.functions.protobuf import RATING, decode_payload
from logtables.functions.time import floor_time, utc_hour
from logtables.operators.audit import top_k_per_group
from logtables.operators.counting import running_totals
from logtables.operators.series import decay_weight, sessions
from logtables.plans.enrichment import finite, rating_log
from logtables.sources.envelope import distinct_records

DECAY_REFERENCE = datetime(2026, 3, 30, tzinfo=timezone.utc)
BURST_START = datetime(2026, 3, 2, tzinfo=timezone.utc)
BURST_END = datetime(2026, 3, 30, tzinfo=timezone.utc)
SAMPLE_SEED = 42


def valid_ratings(spark: SparkSession, base_dir: str, distinct: bool = True) -> DataFrame:
    """Distinct decodable rating records with a long key: partition, offset, timestamp,
    movie_key, payload_id and rating.

    ``distinct=False`` keeps replayed copies, for statistics that copies cannot change
    (distinct counts, maxima), which then need no dedupe shuffle.
    """
    records = (
        rating_log(spark, base_dir)
        .where(valid_long_bytes("key") & F.col("value").isNotNull())
        .select("topic", "partition", "offset", "timestamp", "key", "value")
    )
    if distinct:
        records = distinct_records(records)
    d = records.withColumn("m", decode_payload("value", RATING)).where(F.col("m.error").isNull())
    return d.select(
        "partition",
        "offset",
        "timestamp",
        long_from_bytes("key").alias("movie_key"),
        F.col("m.id").alias("payload_id"),
        F.col("m.rating").alias("rating"),
    )


def rating_average_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie's running count and mean after every finite rating, in time order."""
    ratings = valid_ratings(spark, base_dir).where(finite("rating"))
    running = running_totals(
        ratings, "movie_key", ["timestamp", "partition", "offset"], sums={"sum": F.col("rating")}
    )
    return running.select(
        "partition",
        "offset",
        "movie_key",
        "running_count",
        (F.col("running_sum") / F.col("running_count")).alias("running_mean"),
    )


def rating_counts_windowed(spark: SparkSession, base_dir: str, minutes: int = 10) -> DataFrame:
    """Per movie and window of event time, the ratings and the mean of finite ones."""
    ratings = valid_ratings(spark, base_dir)
    return ratings.groupBy("movie_key", floor_time("timestamp", minutes * 60).alias("window_start")).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg(F.when(finite("rating"), F.col("rating"))).alias("mean_rating"),
    )


def session_rating_bursts(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each movie's ratings grouped into sessions separated by ``gap_minutes`` of silence."""
    ratings = valid_ratings(spark, base_dir)
    s = sessions(ratings, "movie_key", "timestamp", ["partition", "offset"], gap_seconds=gap_minutes * 60)
    return s.select("movie_key", "first_time", "last_time", F.col("events").alias("ratings"))


def decayed_movie_popularity(
    spark: SparkSession, base_dir: str, reference: datetime = DECAY_REFERENCE, half_life_days: float = 1.0
) -> DataFrame:
    """Each movie's popularity: ratings weighted by 2^-(age in days / half life)."""
    ratings = valid_ratings(spark, base_dir)
    w = decay_weight(F.col("timestamp"), F.lit(reference).cast("timestamp"), half_life_days * 86400)
    return ratings.groupBy("movie_key").agg(F.sum(w).alias("score"), F.count(F.lit(1)).alias("ratings"))


def rating_burst_anomalies(
    spark: SparkSession, base_dir: str, min_ratings: int = 10, sigmas: float = 3.0
) -> DataFrame:
    """Movie-hours with at least ``min_ratings`` and more than mean + ``sigmas`` standard
    deviations of the movie's hourly counts over the whole range, empty hours included."""
    start, end = F.lit(BURST_START).cast("timestamp"), F.lit(BURST_END).cast("timestamp")
    hours = int((BURST_END - BURST_START).total_seconds() // 3600)
    ratings = valid_ratings(spark, base_dir).where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    hourly = ratings.groupBy("movie_key", utc_hour("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("ratings"))
    stats = hourly.groupBy("movie_key").agg(
        (F.sum("ratings") / F.lit(hours)).alias("mean_hourly"),
        F.sum(F.col("ratings") * F.col("ratings")).alias("_sq"),
    )
    stats = stats.withColumn(
        "sd_hourly",
        F.sqrt(F.greatest(F.col("_sq") / F.lit(hours) - F.col("mean_hourly") * F.col("mean_hourly"), F.lit(0.0))),
    ).drop("_sq")
    return (
        hourly.join(stats, "movie_key")
        .where(
            (F.col("ratings") >= min_ratings)
            & (F.col("ratings") > F.col("mean_hourly") + F.lit(sigmas) * F.col("sd_hourly"))
        )
        .select("movie_key", "hour", "ratings", "mean_hourly", "sd_hourly")
    )


def approx_rating_quantiles(
    spark: SparkSession, base_dir: str, min_ratings: int = 100, accuracy: int = 10000
) -> DataFrame:
    """Median and 90th percentile of each movie with at least ``min_ratings`` finite ratings,
    from a mergeable quantile summary with relative rank error 1/``accuracy``."""
    ratings = valid_ratings(spark, base_dir).where(finite("rating"))
    q = ratings.groupBy("movie_key").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.percentile_approx("rating", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.where(F.col("ratings") >= min_ratings).select(
        "movie_key", "ratings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_distinct_movies_per_hour(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct rated movies per UTC hour, by HyperLogLog++.

    Replayed copies repeat a movie already counted, so the ratings are not deduplicated.
    """
    ratings = valid_ratings(spark, base_dir, distinct=False)
    return ratings.groupBy(utc_hour("timestamp").alias("hour")).agg(
        F.approx_count_distinct("movie_key", rsd).cast("double").alias("estimate")
    )


def uniform_hash(seed: int, *cols: str) -> F.Column:
    """A reproducible pseudo-random number in [0, 1) from a seed and the named columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def rating_sample_per_movie(spark: SparkSession, base_dir: str, size: int = 20, seed: int = SAMPLE_SEED) -> DataFrame:
    """A seeded uniform sample of up to ``size`` valid ratings per movie, without replacement.

    Every rating draws a number from a hash of the seed and its position; each movie keeps
    its ``size`` smallest draws, an exact top-k cut in two rounds so a hot movie is split.
    """
    ratings = valid_ratings(spark, base_dir).withColumn("_u", uniform_hash(seed, "partition", "offset"))
    picked = top_k_per_group(
        ratings, ["movie_key"], [F.col("_u"), F.col("partition"), F.col("offset")], size, spread_by=["partition", "offset"]
    )
    return picked.select("partition", "offset", "movie_key", "rating")


def log_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible sample of the rating log's records, each kept with ``fraction``.

    The decision depends only on the seed and the record's position, so reruns and
    replayed copies agree. A filter on the scan: no shuffle beyond removing copies.
    """
    log = rating_log(spark, base_dir)
    kept = log.where(uniform_hash(seed, "partition", "offset") < F.lit(fraction))
    return distinct_records(kept).select("key", "value", "partition", "offset", "timestamp")

