"""Streaming jobs: each reads its logs as streams, with a checkpoint, and returns a batch read of
what its sink holds.

A job's checkpoint and sink live in a fresh folder under the work root; running a job
function again on the same folder (see the ``*_into`` functions) resumes from the
checkpoint instead of starting over.

To keep a stream running, use :func:`start_word_count` or :func:`start_rating_enrichment`. They
take any streaming DataFrames with the log columns and return the running query at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtables.functions.keys import long_to_bytes, utf8_bytes
from logtables.functions.time import floor_time, utc_date
from logtables.operators import enrichment as en
from logtables.operators.asof import snapshot_join
from logtables.operators.changelog import changelog_versions
from logtables.operators.offsets import new_records, seen_offsets
from logtables.plans.enrichment import RATED_TOPIC
from logtables.plans.movies import movie_log
from logtables.plans.outputs import ACCEPTED, QUARANTINED
from logtables.session import new_work_dir
from logtables.sources.envelope import read_log, read_log_stream, table_path
from logtables.streaming import aggregates as agg
from logtables.streaming.arrivals import by_arrival_day, hold_back, let_in, read_arrivals
from logtables.streaming.enrichment import run_live_join
from logtables.streaming.sinks import TO_THE_END, StoredChanges, read_appended, run_batches, write_batch

CONTINUOUS = {"processingTime": "0 seconds"}
COUNT_TOPIC = "streams-wordcount-output"
RATED_COLUMNS = ["key", "value", "timestamp", "rating_partition", "rating_offset"]

_PAYLOADS = "error string, key binary, value binary, movie_value binary, outcome string"
#: What the typed enrichment writes. Only rows set aside keep their key and payloads.
TYPED_ROWS = (
    "rating_partition int, rating_offset bigint, rating_time timestamp, movie_key bigint, id bigint, title string, "
    f"release_year int, rating double, version_offset bigint, {_PAYLOADS}"
)
#: What the encoded enrichment writes: rated-movie records, or both payloads of a pair set aside.
ENCODED_ROWS = (
    "key binary, value binary, timestamp timestamp, rating_partition int, rating_offset bigint, error string, "
    "movie_value binary, outcome string"
)


def _stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    return read_log_stream(spark, table_path(base_dir, name), max_files_per_trigger=max_files)


def latest_movie_table_stream_into(spark: SparkSession, base_dir: str, root: str, trigger: dict | None = None) -> DataFrame:
    """Run the latest-table stream into ``root``; returns the current table it published."""
    updates = agg.latest_table_updates(_stream(spark, base_dir, "movie_log"))
    table = StoredChanges(spark, f"{root}/changelog", updates.schema, ["key"])
    run_batches(updates, table.write, f"{root}/checkpoint", trigger, mode="update").awaitTermination()
    return table.rows().where(F.col("value").isNotNull())


def latest_movie_table_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maintain the latest movie table from the changelog read as a stream.

    Each micro-batch publishes its changed keys, a delete as a null value. The returned
    table is the changelog reduced to each key's last update, deletes dropped.
    """
    root = new_work_dir(spark, "latest-movie-table-stream")
    return latest_movie_table_stream_into(spark, base_dir, root).select(
        "key", "value", "partition", "offset", "timestamp"
    )


def start_word_count(text_log: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Start counting the words of a streaming text log; :func:`published_word_counts` reads the counts.

    Without a trigger, micro-batches follow each other until the query is stopped. Started again
    on the same ``root``, it goes on where it stopped.
    """
    return agg.run_totals(text_log, agg.word_counts, ["word"], root, trigger or CONTINUOUS)


def published_word_counts(text_log: DataFrame, root: str) -> StoredChanges:
    """The word counts that :func:`start_word_count` publishes, as a changelog and as a table."""
    return agg.stored_totals(text_log, agg.word_counts, ["word"], root)


def start_rating_enrichment(
    movie_log: DataFrame, rating_log: DataFrame, root: str, trigger: dict | None = None, typed: bool = False, **join
) -> StreamingQuery:
    """Start enriching streaming ratings with the movie table as it changes.

    Without a trigger, micro-batches follow each other until the query is stopped. The results are
    rated-movie records, or ``typed`` columns; :func:`enriched_ratings` reads them. Matched pairs that
    do not decode are set aside: ``read_quarantined(spark, f"{root}/sink")``. More options go to the
    live join: ``seed``, ``key_rows``.
    """
    finish = en.with_rejected_bytes if typed else en.rated_movie_records

    def write(matches: DataFrame, batch_id: int) -> None:
        _write_enriched(finish(en.typed_rows(en.decode_pairs(matches))), root, batch_id)

    return run_live_join(movie_log, rating_log, root, write, trigger or CONTINUOUS, **join)


def _write_enriched(rows: DataFrame, root: str, batch_id: int) -> None:
    outcome = F.when(F.col("error").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED))
    write_batch(rows.withColumn("outcome", outcome), f"{root}/sink", batch_id, ["outcome"])


def enriched_ratings(spark: SparkSession, root: str, typed: bool = False) -> DataFrame:
    """The rows that an enrichment stream has written to ``root``, without those set aside."""
    rows = read_appended(spark, f"{root}/sink", TYPED_ROWS if typed else ENCODED_ROWS).where(F.col("outcome") == ACCEPTED)
    return rows.select(*(en.ENRICHED_COLUMNS if typed else RATED_COLUMNS))


def word_count_stream_into(
    spark: SparkSession, base_dir: str, root: str, trigger: dict | None = None, max_files: int | None = None
) -> DataFrame:
    """Run the streaming word count into ``root``; returns each word's last published count."""
    lines = _stream(spark, base_dir, "text_log", max_files)
    start_word_count(lines, root, trigger or TO_THE_END).awaitTermination()
    return published_word_counts(lines, root).rows()


def word_count_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running word counts over the text log read as a stream, published as a changelog."""
    return word_count_stream_into(spark, base_dir, new_work_dir(spark, "word-count-stream"))


def _totals(spark: SparkSession, log: DataFrame, totals: Callable, keys: list[str], name: str) -> DataFrame:
    root = new_work_dir(spark, name)
    agg.run_totals(log, totals, keys, root).awaitTermination()
    return agg.stored_totals(log, totals, keys, root).rows()


def word_count_windowed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words counted per UTC hour of event time over the text log read as a stream.

    No watermark: a late line still counts in its hour, however late it arrives.
    """
    keys = ["window_start", "word"]
    return _totals(spark, _stream(spark, base_dir, "text_log"), agg.windowed_word_counts, keys, "word-count-windowed")


def rating_counts_windowed_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie's valid ratings per ten-minute window of event time, as a stream."""
    keys = ["movie_key", "window_start"]
    current = _totals(spark, _stream(spark, base_dir, "rating_log"), agg.rating_windows, keys, "rating-windows")
    return current.select(*keys, "ratings", F.try_divide("rating_sum", "scored").alias("mean_rating"))


def enrich_ratings_stream_into(
    spark: SparkSession, base_dir: str, root: str, trigger: dict | None = None, max_files: int | None = None, typed: bool = False
) -> DataFrame:
    """Run the streaming enrichment over stored logs into ``root``; returns the rows it wrote.

    Every row appears exactly once across micro-batches and restarts.
    """
    movies, ratings = [_stream(spark, base_dir, name, max_files) for name in ("movie_log", "rating_log")]
    start_rating_enrichment(movies, ratings, root, trigger or TO_THE_END, typed).awaitTermination()
    return enriched_ratings(spark, root, typed)


def replay_into_stream(spark: SparkSession, logs: dict[str, DataFrame], root: str, typed: bool = False) -> DataFrame:
    """Feed stored movie and rating records to one running enrichment, a ``slice`` at a time.

    Each slice is one micro-batch, so a micro-batch never holds more than one slice of each log. Returns
    the rows written to ``root``. Run again on the same ``root`` after a stop, it goes on with the slices
    that still wait.
    """
    arrived = f"{root}/arrived"
    hold_back(logs, arrived)
    arrivals = read_arrivals(spark, arrived)
    movies, ratings = [arrivals.where(F.col("log") == name) for name in ("movie_log", "rating_log")]
    query = start_rating_enrichment(movies, ratings, f"{root}/run", typed=typed)
    try:
        for _ in let_in(spark, arrived):
            query.processAllAvailable()
    finally:
        query.stop()
    return enriched_ratings(spark, f"{root}/run", typed)


def by_processing_week(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Both logs in weekly slices, movie records by their effective time.

    Fed in this order, the live enrichment equals the point-in-time replay.
    """
    movies = changelog_versions(read_log(spark, table_path(base_dir, "movie_log")))
    ratings = read_log(spark, table_path(base_dir, "rating_log"))
    return {"movie_log": movies.withColumn("slice", _week("valid_from")), "rating_log": ratings.withColumn("slice", _week("timestamp"))}


def enrich_ratings_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rating enrichment run continuously, with the movie table kept as the stream goes on.

    The logs arrive week by week while the stream runs, so no micro-batch holds the whole backlog.
    """
    return replay_into_stream(spark, by_processing_week(spark, base_dir), new_work_dir(spark, "enrich-ratings-stream"))


def live_rating_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings enriched as they stream in from a movie table that keeps changing, typed.

    The logs are fed week by week, movie records by their effective time, so the result equals the
    point-in-time join and no micro-batch holds more than a week.
    """
    return replay_into_stream(spark, by_processing_week(spark, base_dir), new_work_dir(spark, "live-rating-join"), typed=True)


def live_rating_join_by_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings enriched live in daily batches, in the order in which records arrive.

    A record arrives on the day of the latest record before it in its partition. So a late rating
    meets the movie table as it stands on arrival, and a backdated movie record changes nothing for
    ratings of earlier days.
    """
    logs = {name: by_arrival_day(read_log(spark, table_path(base_dir, name))) for name in ("movie_log", "rating_log")}
    return replay_into_stream(spark, logs, new_work_dir(spark, "live-join-by-arrival"), typed=True)


def run_both_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the rating enrichment and the word count side by side, fed while they run.

    Both streams start before any record has arrived. The logs then arrive week by week; when all of
    them are processed, the streams are stopped. Returns what they published, as ``(topic, key, value)``:
    every rated movie, and each word's last count.
    """
    root = new_work_dir(spark, "both-streams")
    lines = read_log(spark, table_path(base_dir, "text_log")).withColumn("slice", _week("timestamp"))
    hold_back(by_processing_week(spark, base_dir) | {"text_log": lines}, f"{root}/arrived")
    return feed_both_streams(spark, root)


def feed_both_streams(spark: SparkSession, root: str, portions: int | None = None) -> DataFrame:
    """Start both streams on ``root``, let waiting portions in (all, or so many), stop them, and read their topics."""
    arrivals = read_arrivals(spark, f"{root}/arrived")
    movies, ratings, text = [arrivals.where(F.col("log") == name) for name in ("movie_log", "rating_log", "text_log")]
    running = [start_rating_enrichment(movies, ratings, f"{root}/rated"), start_word_count(text, f"{root}/counted")]
    try:
        for number, _ in enumerate(let_in(spark, f"{root}/arrived"), 1):
            for query in running:
                query.processAllAvailable()
            if number == portions:
                break
    finally:
        for query in running:
            query.stop()
    rated = enriched_ratings(spark, f"{root}/rated").select(F.lit(RATED_TOPIC).alias("topic"), "key", "value")
    counts = published_word_counts(text, f"{root}/counted").rows()
    return rated.unionByName(
        counts.select(F.lit(COUNT_TOPIC).alias("topic"), utf8_bytes("word").alias("key"), long_to_bytes("count").alias("value"))
    )


def _week(time: str) -> Column:
    return utc_date(floor_time(time, 7 * 24 * 3600))


def snapshot_rating_join_stream_into(
    spark: SparkSession, base_dir: str, root: str, trigger: dict | None = None, max_files: int | None = None
) -> DataFrame:
    """Run the stream-static snapshot join into ``root``; returns the accepted rows.

    The movie table is read once, as a static DataFrame, when the query starts. Movie
    versions that land after that are not seen, which is what makes this the snapshot
    form of the join; use :func:`live_rating_join` for a table that keeps changing.
    """
    table = en.movie_table(movie_log(spark, base_dir))
    offsets = agg.stored_offsets(spark, root)
    ratings = _stream(spark, base_dir, "rating_log", max_files).where("key IS NOT NULL AND value IS NOT NULL")

    def enrich(batch: DataFrame, batch_id: int) -> None:
        events = new_records(batch, offsets.rows(before=batch_id))
        joined = snapshot_join(events.drop("topic"), table, table_columns=en.TABLE_SIDE)
        _write_enriched(en.with_rejected_bytes(en.typed_rows(en.decode_pairs(joined))), root, batch_id)
        offsets.write(seen_offsets(batch), batch_id)

    run_batches(ratings, enrich, f"{root}/checkpoint", trigger).awaitTermination()
    return enriched_ratings(spark, root, typed=True)


def snapshot_rating_join_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings read as a stream, each joined to the final movie table loaded at start."""
    return snapshot_rating_join_stream_into(spark, base_dir, new_work_dir(spark, "snapshot-join-stream"))
