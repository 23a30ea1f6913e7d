"""Jobs behind the pages on which people find movies: charts, search suggestions, merged duplicates.

Ratings are the valid ones of :func:`logtables.plans.ratings.valid_ratings`; a producer's retries
count each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtables.functions.keys import long_from_bytes, long_to_bytes
from logtables.functions.protobuf import MOVIE, decode_payload
from logtables.functions.text import tokenize
from logtables.functions.time import utc_hour
from logtables.operators.asof import point_in_time_join
from logtables.operators.audit import top_k_per_group
from logtables.operators.changelog import changelog_versions
from logtables.operators.components import connected_components
from logtables.operators.phrases import phrase_text
from logtables.plans.enrichment import rating_log
from logtables.plans.movies import decoded_latest_movies, movie_log
from logtables.plans.ratings import valid_ratings
from logtables.session import new_work_dir, stored
from logtables.sources.envelope import ENVELOPE_COLUMNS, distinct_records, read_table

CHART_HOURS = 24


def _search_text(title: str) -> F.Column:
    """A title's lower-cased words with one space between them."""
    return phrase_text(tokenize(title, keep_empty=False))


def _listed_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """``movie_key``, ``title`` and ``release_year`` of the movies in the latest table."""
    latest = decoded_latest_movies(spark, base_dir).where(F.col("m.error").isNull())
    return latest.select(long_from_bytes("key").alias("movie_key"), "m.title", "m.release_year").where("movie_key IS NOT NULL")


def _ratings_by_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_ratings(spark, base_dir).groupBy("movie_key").agg(F.count("*").alias("ratings"))


def title_suggestions(spark: SparkSession, base_dir: str, top: int = 5, longest: int = 20) -> DataFrame:
    """For whatever a user has typed so far, the most rated movies whose title starts with it.

    ``typed`` is every beginning of up to ``longest`` characters of a title's search text, which is its
    lower-cased words with one space between them. Ties go to the smaller movie key. Titles are joined
    to the ranked keys, so that no title is copied for each of its beginnings.
    """
    movies = _listed_movies(spark, base_dir)
    counted = movies.select("movie_key", F.left(_search_text("title"), F.lit(longest)).alias("text")).where("text != ''")
    counted = counted.join(_ratings_by_movie(spark, base_dir), "movie_key", "left").select(
        "movie_key", F.coalesce("ratings", F.lit(0)).alias("ratings"), "text"
    )
    typed = counted.select(
        F.explode(F.transform(F.sequence(F.lit(1), F.length("text")), lambda n: F.left("text", n))).alias("typed"), "movie_key", "ratings"
    )
    best = top_k_per_group(typed, ["typed"], [F.desc("ratings"), F.asc("movie_key")], top, spread_by=["movie_key"])
    return best.join(movies, "movie_key").select("typed", "rank", "movie_key", "title", "ratings")


def _chart_candidates(hourly: DataFrame, top: int) -> DataFrame:
    """Each movie's ratings in the 24 hours before every full hour, if they may be among the ``top``.

    An hour with ratings serves the charts up to the movie's next such hour, so each movie is counted
    once for a chart. If ``top`` movies reach a number within one hour, no movie with fewer ratings in
    the 24 hours is in the charts that cover this hour, and it is left out before anything is sorted.
    """
    by_movie = Window.partitionBy("movie_key").orderBy(F.unix_seconds("hour"))
    recent = F.collect_list(F.struct("hour", "n")).over(by_movie.rangeBetween(-3600 * (CHART_HOURS - 1), 0))
    until_next = (F.unix_seconds(F.lead("hour").over(by_movie)) - F.unix_seconds("hour")) / 3600
    served = F.least(F.lit(CHART_HOURS), until_next.cast("int"))
    counts = hourly.select("movie_key", "hour", recent.alias("recent"), served.alias("served"))
    counts = counts.select("movie_key", "recent", _later_hours("hour", F.col("served")).alias("chart_time"))
    covered = F.filter("recent", lambda x: x["hour"] >= F.col("chart_time") - F.expr(f"INTERVAL {CHART_HOURS} HOURS"))
    ratings = F.aggregate(covered, F.lit(0).cast("long"), lambda total, x: total + x["n"])

    reached = F.sum("movies").over(Window.partitionBy("hour").orderBy(F.desc("n")))
    enough = hourly.groupBy("hour", "n").agg(F.count("*").alias("movies")).withColumn("movies", reached).where(F.col("movies") >= top)
    enough = enough.groupBy("hour").agg(F.max("n").alias("n")).select(_later_hours("hour", F.lit(CHART_HOURS)).alias("chart_time"), "n")
    # One row for each hour of the log.
    least = F.broadcast(enough.groupBy("chart_time").agg(F.max("n").alias("least")))
    counts = counts.select("chart_time", "movie_key", ratings.alias("ratings")).join(least, "chart_time", "left")
    return counts.where(F.col("ratings") >= F.coalesce("least", F.lit(0))).drop("least")


def _later_hours(hour: str, count: F.Column) -> F.Column:
    """A row for each of the ``count`` full hours after ``hour``."""
    return F.explode(F.transform(F.sequence(F.lit(1), count), lambda n: F.timestamp_seconds(F.unix_seconds(hour) + 3600 * n)))


def hourly_movie_chart(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """For every full hour, the movies rated most often in the 24 hours before it.

    Ratings are first counted per movie and hour. Ties go to the smaller movie key. ``previous_rank``
    is the movie's rank an hour earlier, and ``title`` the one it had at the time of the chart.
    """
    hourly = valid_ratings(spark, base_dir).groupBy("movie_key", utc_hour("timestamp").alias("hour")).agg(F.count("*").alias("n"))
    hourly = stored(hourly, "hourly-ratings")
    order = [F.desc("ratings"), F.asc("movie_key")]
    counts = _chart_candidates(hourly, top)
    chart = stored(top_k_per_group(counts, ["chart_time"], order, top, spread_by=["movie_key"]), "movie-chart")

    earlier = chart.select(
        (F.col("chart_time") + F.expr("INTERVAL 1 HOUR")).alias("chart_time"), "movie_key", F.col("rank").alias("previous_rank")
    )
    entries = chart.select("chart_time", "movie_key", long_to_bytes("movie_key").alias("key"))
    versions = changelog_versions(movie_log(spark, base_dir).join(entries.select("key").distinct(), "key", "left_semi"))
    named = point_in_time_join(entries, versions, event_time="chart_time", table_columns={"value": "movie"})
    decoded = named.withColumn("m", decode_payload("movie", MOVIE))
    titles = decoded.select("chart_time", "movie_key", F.when(F.col("m.error").isNull(), F.col("m.title")).alias("title"))
    position = ["chart_time", "movie_key"]
    return chart.join(titles, position, "left").join(earlier, position, "left").select(
        "chart_time", "rank", "movie_key", "title", "ratings", "previous_rank"
    )


def merge_duplicate_movies(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Movies listed under several ids, the id kept for each, and their ratings moved to it.

    Ids are the same movie when the catalog or the latest table gives them a title with the same words
    and the same year, also when other ids link them. Names without a word or a year count for
    nothing. The rating log is written to ``out`` with the kept ids as keys, each record once.
    """
    listed = _listed_movies(spark, base_dir).withColumnRenamed("movie_key", "id")
    names = read_table(spark, base_dir, "movie_catalog").select("id", "title", "release_year").unionByName(listed)
    names = names.select("id", _search_text("title").alias("name"), "release_year").where("name != '' AND release_year != 0").distinct()
    # Each id is linked to the smallest of its name, so a name's ids never meet in pairs.
    smallest = names.groupBy("name", "release_year").agg(F.min("id").alias("first_id"))
    links = names.join(smallest, ["name", "release_year"]).where("id != first_id").select("id", "first_id")
    same = stored(connected_components(links, "id", "first_id"), "same-movies")

    moved = same.where("node != component").select(long_to_bytes("node").alias("key"), long_to_bytes("component").alias("kept_key"))
    records = distinct_records(rating_log(spark, base_dir)).join(moved, "key", "left")
    path = out or new_work_dir(spark, "ratings-of-merged-movies")
    records.withColumn("key", F.coalesce("kept_key", "key")).select(*ENVELOPE_COLUMNS).write.parquet(path)

    counts = _ratings_by_movie(spark, base_dir).withColumnRenamed("movie_key", "node")
    return same.join(counts, "node", "left").select(
        F.col("node").alias("id"), F.col("component").alias("kept_id"), F.coalesce("ratings", F.lit(0)).alias("ratings")
    )
