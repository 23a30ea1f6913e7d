"""Jobs over the movie changelog: the latest table, its history and its compacted log.

Each job takes a SparkSession and the folder holding the logs (``movie_log.parquet`` and
friends) and returns a DataFrame. Jobs that must leave files behind write them under the
session's work folder (``spark.checkpoint.dir``) and return a read of what they wrote.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from logtables.functions.keys import long_from_bytes, long_to_bytes
from logtables.functions.protobuf import MOVIE, decode_payload, encode_payload
from logtables.functions.text import tokenize
from logtables.operators import changelog as cl
from logtables.operators.counting import with_tokens
from logtables.operators.phrases import phrase_mentions, phrase_text
from logtables.operators.staging import as_log
from logtables.plans.sql_fragments import key_as_long
from logtables.plans.text import text_records
from logtables.session import new_work_dir
from logtables.sources.buckets import BucketedTable
from logtables.sources.envelope import ENVELOPE, ENVELOPE_COLUMNS, RECORD_ID, distinct_records, read_log, read_table, table_path

TABLE_COLUMNS = ["key", "value", "partition", "offset", "timestamp"]

# DuckDB reference SQL over views named after the tables.
_DISTINCT_MOVIES = "(SELECT DISTINCT * FROM movie_log WHERE key IS NOT NULL)"
_VERSIONS = f"""(
  SELECT *, lead(valid_from) OVER (PARTITION BY key ORDER BY "offset") AS valid_to
  FROM (SELECT *, max(timestamp) OVER (PARTITION BY key ORDER BY "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS valid_from
        FROM {_DISTINCT_MOVIES}))"""

LATEST_MOVIE_TABLE_SQL = f"""
SELECT key, value, partition, "offset", timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn FROM {_DISTINCT_MOVIES})
WHERE rn = 1 AND value IS NOT NULL
"""

CHANGELOG_COMPACTION_SQL = f"""
SELECT key, value, topic, partition, "offset", timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn FROM {_DISTINCT_MOVIES})
WHERE rn = 1
"""

MOVIE_VERSION_HISTORY_SQL = f"""
SELECT key, partition, "offset", value, valid_from, valid_to, value IS NULL AS is_delete FROM {_VERSIONS}
"""

MOVIE_TABLE_AS_OF_SQL = f"""
SELECT key, value, partition, "offset", timestamp FROM {_VERSIONS}
WHERE valid_from <= TIMESTAMPTZ '2026-03-16 00:00:00+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2026-03-16 00:00:00+00')
  AND value IS NOT NULL
"""

CHANGELOG_BETWEEN_SNAPSHOTS_SQL = f"""
WITH v AS {_VERSIONS},
old AS (SELECT key, value FROM v WHERE valid_from <= TIMESTAMPTZ '2026-03-09 00:00:00+00'
        AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2026-03-09 00:00:00+00') AND value IS NOT NULL),
new AS (SELECT key, value FROM v WHERE valid_from <= TIMESTAMPTZ '2026-03-23 00:00:00+00'
        AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2026-03-23 00:00:00+00') AND value IS NOT NULL)
SELECT coalesce(old.key, new.key) AS key,
       CASE WHEN old.key IS NULL THEN 'inserted' WHEN new.key IS NULL THEN 'deleted' ELSE 'updated' END AS change,
       old.value AS old_value, new.value AS new_value
FROM old FULL OUTER JOIN new ON old.key = new.key
WHERE old.key IS NULL OR new.key IS NULL OR old.value <> new.value
"""

MOVIE_LIFECYCLE_SQL = f"""
SELECT key, {key_as_long("key")} AS movie_key, min(timestamp) AS first_time, max(timestamp) AS last_time,
       count(*) AS records, count(value) AS versions, count(*) - count(value) AS deletes,
       count(DISTINCT value) AS distinct_values,
       arg_max(value IS NOT NULL, "offset") AS live_at_end
FROM {_DISTINCT_MOVIES} GROUP BY key
"""

# Instants the movie-table reports are taken at.
TABLE_AS_OF = datetime(2026, 3, 16, tzinfo=timezone.utc)
SNAPSHOT_OLD = datetime(2026, 3, 9, tzinfo=timezone.utc)
SNAPSHOT_NEW = datetime(2026, 3, 23, tzinfo=timezone.utc)


def movie_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log(spark, table_path(base_dir, "movie_log"))


def latest_movie_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The movie changelog as its latest-value table: the last record per key, deletes removed."""
    return cl.latest_by_key(movie_log(spark, base_dir), columns=TABLE_COLUMNS[1:]).select(*TABLE_COLUMNS)


def changelog_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact the changelog as a compacted topic keeps it: the last record per key,
    tombstones included, written as a log in the envelope schema."""
    log = movie_log(spark, base_dir)
    compacted = cl.latest_by_key(log, columns=ENVELOPE_COLUMNS[1:], keep_deletes=True).select(
        *ENVELOPE_COLUMNS
    )
    path = new_work_dir(spark, "movie-log-compacted")
    compacted.write.mode("errorifexists").parquet(path)
    return read_log(spark, path)


def movie_table_as_of(spark: SparkSession, base_dir: str, at: datetime = TABLE_AS_OF) -> DataFrame:
    """The movie table as it stood at an instant, from records' effective times."""
    versions = cl.changelog_versions(movie_log(spark, base_dir))
    return cl.table_as_of(versions, at).select(*TABLE_COLUMNS)


def movie_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every movie record with its validity interval: a slowly changing history."""
    versions = cl.changelog_versions(movie_log(spark, base_dir))
    return versions.select(
        "key",
        "partition",
        "offset",
        "value",
        "valid_from",
        "valid_to",
        F.col("value").isNull().alias("is_delete"),
    )


def changelog_between_snapshots(
    spark: SparkSession, base_dir: str, old: datetime = SNAPSHOT_OLD, new: datetime = SNAPSHOT_NEW
) -> DataFrame:
    """Keys inserted, deleted or changed between two instants of the movie table."""
    versions = cl.changelog_versions(movie_log(spark, base_dir))
    return cl.changes_between(versions, old, new)


def movie_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each movie key's life: first and last record, versions, deletes and final state."""
    records = distinct_records(cl.non_null_keys(movie_log(spark, base_dir)))
    return cl.key_lifecycle(records).select(
        "key",
        long_from_bytes("key").alias("movie_key"),
        "first_time",
        "last_time",
        "records",
        "versions",
        "deletes",
        "distinct_values",
        "live_at_end",
    )


def movie_table_upsert_merge(spark: SparkSession, base_dir: str, batches: int = 4) -> DataFrame:
    """Maintain a stored latest-movie table by merging the changelog in batches.

    The log is cut into ``batches`` consecutive offset ranges per partition, stored once and
    applied in order. A merge rewrites only the buckets that hold the batch's keys, and re-applying
    a batch leaves the table unchanged. Returns the live rows after the last batch.
    """
    log = movie_log(spark, base_dir)
    # One row per topic partition: a broadcast bounded by the partition count.
    bounds = log.groupBy("partition").agg(F.max("offset").alias("_max_offset"))
    part = F.floor(F.col("offset") * batches / (F.col("_max_offset") + 1)).cast("int")
    root = new_work_dir(spark, "movie-table")
    sliced = log.join(F.broadcast(bounds), "partition").where("key IS NOT NULL").select(*TABLE_COLUMNS, part.alias("slice"))
    sliced.write.partitionBy("slice").parquet(f"{root}/slices")
    schema = StructType([ENVELOPE[name] for name in TABLE_COLUMNS])
    slices = spark.read.schema(StructType([*schema.fields, StructField("slice", IntegerType())])).parquet(f"{root}/slices")
    table = BucketedTable(spark, f"{root}/table", schema, "key")
    for i in range(batches):
        table.update(slices.where(F.col("slice") == i).drop("slice"), cl.merge_changelog_batch)
    return table.rows().where(F.col("value").isNotNull())


def decoded_latest_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest movie table with the payload decoded (``m.id``, ``m.title``, ...)."""
    return latest_movie_table(spark, base_dir).withColumn("m", decode_payload("value", MOVIE))


def publish_catalog_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the upserts and deletes that bring the movie changelog in line with the catalog.

    A catalog movie is sent when its key is not live, or the live payload does not decode or
    decodes to other fields. A live key that no catalog movie has is deleted. The records are
    written as a log that starts behind the changelog's last offset. Appended to it, they make its latest table equal the catalog, so
    another run sends nothing.
    """
    fields = F.struct("id", F.coalesce("title", F.lit("")).alias("title"), F.coalesce("release_year", F.lit(0)).alias("release_year"))
    catalog = (
        read_table(spark, base_dir, "movie_catalog").where(F.col("id").isNotNull())
        .select(long_to_bytes("id").alias("key"), fields.alias("wanted")).distinct()
    )
    live = decoded_latest_movies(spark, base_dir).select("key", "m")
    same = F.col("m.error").isNull() & (F.struct("m.id", "m.title", "m.release_year") == F.col("wanted"))
    changed = live.join(catalog, "key", "full").where(F.col("m").isNull() | F.col("wanted").isNull() | ~same)
    upsert = F.when(F.col("wanted").isNotNull(), encode_payload("wanted", MOVIE))
    end = movie_log(spark, base_dir).agg(F.coalesce(F.max("offset") + 1, F.lit(0))).scalar()
    path = new_work_dir(spark, "catalog-changes")
    as_log(changed.select("key", upsert.alias("value")), "movies", 8, end).write.parquet(path)
    return read_log(spark, path).select("key", "value")


def catalog_log_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids where the typed catalog export and the final movie table disagree."""
    table = (
        decoded_latest_movies(spark, base_dir)
        .where(F.length("key") == 8)
        .select(
            long_from_bytes("key").alias("id"),
            F.col("m.title").alias("t_title"),
            F.col("m.release_year").alias("t_year"),
            F.col("m.error").isNotNull().alias("t_bad"),
        )
    )
    catalog = (
        read_table(spark, base_dir, "movie_catalog")
        .select(
            "id",
            F.coalesce("title", F.lit("")).alias("c_title"),
            F.coalesce("release_year", F.lit(0)).alias("c_year"),
        )
        .distinct()
    )
    joined = catalog.join(table, "id", "full_outer")
    differs = (
        (F.col("c_title") != F.col("t_title")) | (F.col("c_year") != F.col("t_year"))
    )
    per_id = joined.groupBy("id").agg(
        F.max(F.col("c_title").isNotNull().cast("int")).alias("in_catalog"),
        F.max(F.col("t_bad").isNotNull().cast("int")).alias("in_table"),
        F.max(F.coalesce(F.col("t_bad"), F.lit(False)).cast("int")).alias("bad"),
        F.max(F.coalesce(differs, F.lit(False)).cast("int")).alias("differs"),
    )
    status = (
        F.when(F.col("in_table") == 0, F.lit("only_catalog"))
        .when(F.col("in_catalog") == 0, F.lit("only_table"))
        .when(F.col("bad") == 1, F.lit("undecodable"))
        .when(F.col("differs") == 1, F.lit("different"))
    )
    return per_id.select("id", status.alias("status")).where(F.col("status").isNotNull())


def title_token_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """A search index from title words to the movies in the final table that contain them.

    Titles of decodable latest rows are lower-cased and split as the word count splits
    lines, empty tokens dropped; ``occurrences`` counts a token within one title.
    """
    latest = decoded_latest_movies(spark, base_dir).where(F.col("m.error").isNull())
    tokens = latest.select(
        long_from_bytes("key").alias("movie_key"),
        F.explode(tokenize(F.col("m.title"), keep_empty=False)).alias("token"),
    ).where(F.col("movie_key").isNotNull())
    return tokens.groupBy("token", "movie_key").agg(F.count(F.lit(1)).cast("int").alias("occurrences"))


def movie_mentions_in_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which movies people write about: how often every movie's title stands in the text log.

    A line mentions a movie where the title's words stand in it side by side and in order, whatever
    their case, punctuation and spacing. Movies with the same title each get the full counts.
    """
    latest = decoded_latest_movies(spark, base_dir).where(F.col("m.error").isNull())
    movies = latest.select(
        long_from_bytes("key").alias("movie_key"), F.col("m.title").alias("title"), tokenize("m.title", keep_empty=False).alias("tokens")
    ).where(F.col("movie_key").isNotNull())
    lines = with_tokens(text_records(spark, base_dir, "timestamp"), keep_empty=False)
    per_line = phrase_mentions(lines, movies, [*RECORD_ID, "timestamp"])
    counts = per_line.groupBy("phrase").agg(
        F.count("*").alias("lines"), F.sum("mentions").alias("mentions"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"),
    )
    return movies.withColumn("phrase", phrase_text("tokens")).join(counts, "phrase").select(
        "movie_key", "title", "lines", "mentions", "first_time", "last_time"
    )


def movie_version_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every movie record with what it changed against the key's previous record.

    ``change`` is 'insert' (first record, or after a delete), 'delete', 'update' (decoded
    fields differ) or 'repeat' (same fields again). For updates, ``title_changed``,
    ``year_changed`` and ``id_changed`` name the fields, and ``cosmetic_title`` is true when
    the titles differ only in case or outer spaces. When either payload does not decode,
    the bytes decide between 'update' and 'repeat' and the field flags are null.
    """
    records = distinct_records(cl.non_null_keys(movie_log(spark, base_dir))).select(
        "key", "partition", "offset", "timestamp", "value"
    )
    paired = cl.with_previous(records).withColumn("m", decode_payload("value", MOVIE)).withColumn(
        "p", decode_payload("previous.value", MOVIE)
    )
    had_row = F.col("previous").isNotNull() & F.col("previous.value").isNotNull()
    title_changed = F.col("m.title") != F.col("p.title")
    year_changed = F.col("m.release_year") != F.col("p.release_year")
    id_changed = F.col("m.id") != F.col("p.id")
    undecodable = F.col("m.error").isNotNull() | F.col("p.error").isNotNull()
    change = (
        F.when(F.col("value").isNull(), F.lit("delete"))
        .when(~had_row, F.lit("insert"))
        .when(undecodable, F.when(F.col("value") == F.col("previous.value"), F.lit("repeat")).otherwise(F.lit("update")))
        .when(title_changed | year_changed | id_changed, F.lit("update"))
        .otherwise(F.lit("repeat"))
    )
    updated = (change == F.lit("update")) & ~undecodable
    cosmetic = title_changed & (F.lower(F.trim("m.title")) == F.lower(F.trim("p.title")))
    return paired.select(
        "key",
        long_from_bytes("key").alias("movie_key"),
        "partition",
        "offset",
        "timestamp",
        change.alias("change"),
        F.when(updated, title_changed).alias("title_changed"),
        F.when(updated, year_changed).alias("year_changed"),
        F.when(updated, id_changed).alias("id_changed"),
        F.when(updated, cosmetic).alias("cosmetic_title"),
    )
