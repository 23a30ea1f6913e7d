"""Jobs that scan, stage, re-key, validate and audit the raw logs.

These jobs work on the envelope columns and on payloads as bytes; payloads are decoded only
where a job needs a field from them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logtables.functions.keys import long_from_bytes, long_to_bytes, valid_long_bytes
from logtables.functions.protobuf import MOVIE, RATING, decode_payload
from logtables.functions.text import is_valid_utf8
from logtables.functions.time import micros_between, utc_date
from logtables.operators.audit import prior_max, top_k_per_group
from logtables.operators.staging import rekey, stage_by_key
from logtables.plans.outputs import ACCEPTED, QUARANTINED, write_with_quarantine
from logtables.plans.sql_fragments import key_as_long
from logtables.session import new_work_dir
from logtables.sources.envelope import ENVELOPE_COLUMNS, RECORD_ID, copies_together, distinct_records, read_log, table_path

LOGS = ("movie_log", "rating_log", "text_log")
KEYED_LOGS = ("movie_log", "rating_log")
MESSAGES = {"movie_log": MOVIE, "rating_log": RATING}

# DuckDB reference SQL over views named after the tables.
_ALL_LOGS = "(SELECT * FROM movie_log UNION ALL SELECT * FROM rating_log UNION ALL SELECT * FROM text_log)"

READ_MOVIE_LOG_SQL = f"""
SELECT DISTINCT key, value, partition, "offset", timestamp, {key_as_long("key")} AS movie_key FROM movie_log
"""

LONG_KEY_DECODE_SQL = f"""
SELECT DISTINCT topic, partition, "offset", {key_as_long("key")} AS movie_key, octet_length(key) = 8 AS valid_length
FROM (SELECT * FROM movie_log UNION ALL SELECT * FROM rating_log) WHERE key IS NOT NULL
"""

REPLAY_DUPLICATE_REMOVAL_SQL = """
SELECT table_name, count(*) AS rows, count(DISTINCT (topic, partition, "offset")) AS records,
       count(*) - count(DISTINCT (topic, partition, "offset")) AS replayed_copies
FROM (SELECT 'movie_log' AS table_name, * FROM movie_log UNION ALL
      SELECT 'rating_log', * FROM rating_log UNION ALL SELECT 'text_log', * FROM text_log)
GROUP BY table_name
"""

PRODUCER_RETRY_DUPLICATES_SQL = f"""
SELECT topic, key, value, timestamp, count(*) AS copies,
       arg_min(partition, (partition, "offset")) AS first_partition,
       arg_min("offset", (partition, "offset")) AS first_offset
FROM (SELECT DISTINCT * FROM {_ALL_LOGS})
GROUP BY topic, key, value, timestamp HAVING count(*) >= 2
"""

PARTITION_OFFSET_SUMMARY_SQL = f"""
SELECT topic, partition, count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") + 1 AS next_offset, min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp,
       count(*) - count(key) AS null_keys, count(*) - count(value) AS null_values
FROM (SELECT DISTINCT * FROM {_ALL_LOGS}) GROUP BY topic, partition
"""

OUT_OF_ORDER_RECORDS_SQL = f"""
SELECT topic, partition, "offset", timestamp, prior_max, epoch_us(prior_max) - epoch_us(timestamp) AS lateness_us
FROM (SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM (SELECT DISTINCT topic, partition, "offset", timestamp FROM {_ALL_LOGS}))
WHERE timestamp < prior_max
"""

KEY_SKEW_REPORT_SQL = f"""
WITH r AS (SELECT DISTINCT topic, partition, "offset", key FROM (SELECT * FROM movie_log UNION ALL SELECT * FROM rating_log)),
per_key AS (SELECT topic, key, count(*) AS records FROM r WHERE key IS NOT NULL GROUP BY topic, key),
totals AS (SELECT topic, count(*) AS total FROM r GROUP BY topic),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key ASC) AS rank FROM per_key)
SELECT ranked.topic, rank::INTEGER AS rank, key, {key_as_long("key")} AS movie_key, records, records / total AS share
FROM ranked JOIN totals USING (topic) WHERE rank <= 10
"""

WRITE_LOG_ROUNDTRIP_SQL = """
SELECT DISTINCT key, value, topic, partition, "offset", timestamp FROM rating_log
"""


def log(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_log(spark, table_path(base_dir, name))


def union_logs(spark: SparkSession, base_dir: str, names=LOGS) -> DataFrame:
    return reduce(DataFrame.unionByName, [log(spark, base_dir, n) for n in names])


def read_movie_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The movie changelog's records with envelope columns unchanged and the long key."""
    records = distinct_records(log(spark, base_dir, "movie_log"))
    return records.select(
        "key", "value", "partition", "offset", "timestamp", long_from_bytes("key").alias("movie_key")
    )


def long_key_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record keys of both keyed logs read as longs; keys not 8 bytes long are rejected."""
    keyed = union_logs(spark, base_dir, KEYED_LOGS).where(F.col("key").isNotNull())
    records = distinct_records(keyed.select("topic", "partition", "offset", "key"))
    return records.select(
        "topic", "partition", "offset", long_from_bytes("key").alias("movie_key"), valid_long_bytes("key").alias("valid_length")
    )


def rejected_keys(decoded_keys: DataFrame) -> DataFrame:
    """The records whose key is not a long: the rejects of :func:`long_key_decode`."""
    return decoded_keys.where(~F.col("valid_length"))


def replay_duplicate_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per log: rows, distinct records and replayed copies; writes each log deduplicated."""
    root = new_work_dir(spark, "deduplicated-logs")
    parts = []
    for name in LOGS:
        raw = log(spark, base_dir, name)
        path = f"{root}/{name}"
        distinct_records(raw).write.parquet(path)
        rows = raw.select(F.count(F.lit(1))).scalar()
        parts.append(
            read_log(spark, path).agg(F.count(F.lit(1)).alias("records")).select(
                F.lit(name).alias("table_name"),
                rows.alias("rows"),
                "records",
                (rows - F.col("records")).alias("replayed_copies"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def producer_retry_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records sent more than once: equal key, value and timestamp at different offsets."""
    records = distinct_records(union_logs(spark, base_dir))
    first = F.min(F.struct("partition", "offset"))
    groups = records.groupBy("topic", "key", "value", "timestamp").agg(
        F.count(F.lit(1)).alias("copies"), first.alias("first")
    )
    return groups.where(F.col("copies") >= 2).select(
        "topic", "key", "value", "timestamp", "copies",
        F.col("first.partition").alias("first_partition"), F.col("first.offset").alias("first_offset"),
    )


def partition_offset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: records, offset and time ranges, null counts, next offset."""
    narrow = union_logs(spark, base_dir).select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").isNull().alias("null_key"), F.col("value").isNull().alias("null_value"),
    )
    records = distinct_records(narrow)
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") + 1).alias("next_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        F.count_if("null_key").alias("null_keys"),
        F.count_if("null_value").alias("null_values"),
    )


def out_of_order_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late records: timestamp earlier than some record before them in the same partition."""
    records = distinct_records(union_logs(spark, base_dir).select("topic", "partition", "offset", "timestamp"))
    scanned = prior_max(records, ["topic", "partition"], "offset", "timestamp")
    return scanned.where(F.col("timestamp") < F.col("prior_max")).select(
        "topic", "partition", "offset", "timestamp", "prior_max",
        micros_between("prior_max", "timestamp").alias("lateness_us"),
    )


def key_skew_report(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` keys with the most records in each keyed log, and their share."""
    records = distinct_records(union_logs(spark, base_dir, KEYED_LOGS).select(*RECORD_ID, "key"))
    per_key = records.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = records.groupBy("topic").agg(F.count(F.lit(1)).alias("_total"))
    ranked = top_k_per_group(per_key, ["topic"], [F.col("records").desc(), F.col("key").asc()], top, spread_by=["key"])
    # One row per topic: a broadcast bounded by the number of logs.
    return ranked.join(F.broadcast(totals), "topic").select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        "key",
        long_from_bytes("key").alias("movie_key"),
        "records",
        (F.col("records") / F.col("_total")).alias("share"),
    )


def append_records(spark: SparkSession, records: DataFrame, path: str) -> None:
    """Append records to a log folder, skipping records already there.

    A re-run after a crash, or the same batch sent twice, adds no copies: records whose
    ``(topic, partition, offset)`` is already in the folder are left out. Only the stored ids in
    the offset range of ``records`` are read, so a new batch skips the files of older ones.
    Files become visible only when the write job commits.
    """
    from pyspark.errors import AnalysisException

    try:
        existing = read_log(spark, path).select(*RECORD_ID)
        existing.limit(1).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        existing = None
    new = distinct_records(records.select(*ENVELOPE_COLUMNS))
    if existing is not None:
        first, last = records.agg(F.min("offset"), F.max("offset")).first()
        new = new.join(existing.where(F.col("offset").between(first, last)), RECORD_ID, "left_anti")
    new.write.mode("append").parquet(path)


def write_log_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the rating log's distinct records to a new log folder and read it back: every
    record once, columns unchanged."""
    path = new_work_dir(spark, "rating-log-copy")
    append_records(spark, log(spark, base_dir, "rating_log"), path)
    return read_log(spark, path)


def stage_ratings_by_key(spark: SparkSession, base_dir: str, partitions: int = 16) -> DataFrame:
    """Persist the rating log partitioned by key into a staged log and read it back.

    All of a key's records share one staged partition; staged offsets rise with the source
    position within a key.
    """
    back = stage_by_key(spark, log(spark, base_dir, "rating_log"), new_work_dir(spark, "ratings-by-key"), partitions)
    return back.select(
        "key", "value", "timestamp", "source_partition", "source_offset",
        F.col("partition").alias("staged_partition"), F.col("offset").alias("staged_offset"),
    )


def decoded_records(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Distinct records of a keyed log with the payload decoded into ``m``."""
    records = distinct_records(log(spark, base_dir, name))
    return records.withColumn("m", decode_payload("value", MESSAGES[name]))


def rekey_ratings_by_payload_id(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Re-key every rating by the movie id in its payload.

    Undecodable values are set aside: ``read_quarantined(spark, out)``.
    """
    d = decoded_records(spark, base_dir, "rating_log").where(F.col("value").isNotNull())
    rekeyed = rekey(d.withColumn("old_key", F.col("key")), long_to_bytes("m.id"))
    rows = rekeyed.select(
        "partition",
        "offset",
        "old_key",
        F.col("key").alias("new_key"),
        "value",
        "timestamp",
        F.col("m.error").alias("error"),
    )
    return write_with_quarantine(spark, rows, "ratings-by-payload-id", out).drop("error")


def corrupt_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct record whose non-null value fails its topic's decoding, with the reason."""
    parts = []
    for name in KEYED_LOGS:
        d = decoded_records(spark, base_dir, name)
        parts.append(d.select("topic", "partition", "offset", F.col("m.error").alias("reason"), "value"))
    text = distinct_records(log(spark, base_dir, "text_log")).select(
        "topic", "partition", "offset",
        F.when(~is_valid_utf8("value"), F.lit("bad_utf8")).alias("reason"),
        "value",
    )
    parts.append(text)
    return reduce(DataFrame.unionByName, parts).where(F.col("reason").isNotNull())


def corrupt_record_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set aside every record that cannot be decoded with its topic's message type.

    The quarantined records are written to a folder, and the job returns them.
    """
    path = new_work_dir(spark, "quarantine")
    corrupt_records(spark, base_dir).write.parquet(path)
    return spark.read.parquet(path)


def daily_log_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per log and UTC day: records, replayed copies, records with each fault, and clean records.

    A record with several faults counts under each. Text lines may lack a key, and a movie record
    without a value is a delete, so neither makes a record unclean.
    """
    judged = reduce(DataFrame.unionByName, [_with_faults(log(spark, base_dir, name), name) for name in LOGS])
    late = F.coalesce(F.col("timestamp") < F.col("prior_max"), F.lit(False))
    faults = [F.col(c) for c in ("undecodable", "wrong_id", "retried", "lacking")]
    judged = prior_max(judged, ["topic", "partition"], "offset", "timestamp").withColumn("late", late)
    return judged.groupBy("topic", utc_date("timestamp").alias("day")).agg(
        F.count("*").alias("records"),
        F.sum("replayed").alias("replayed"),
        F.count_if("null_key").alias("null_keys"),
        F.count_if("null_value").alias("null_values"),
        F.count_if("undecodable").alias("undecodable"),
        F.count_if("wrong_id").alias("wrong_ids"),
        F.count_if("late").alias("late"),
        F.count_if("retried").alias("retried"),
        F.count_if(~reduce(Column.__or__, faults, F.col("late"))).alias("clean"),
    )


def _with_faults(records: DataFrame, name: str) -> DataFrame:
    """Each record of a log once, with its faults as flags and without its payload."""
    once = copies_together(records).groupBy(*ENVELOPE_COLUMNS).agg((F.count("*") - 1).alias("replayed"))
    null_key, null_value = F.col("key").isNull(), F.col("value").isNull()
    if name in MESSAGES:
        once = once.withColumn("m", decode_payload("value", MESSAGES[name]))
        undecodable = F.col("m.error").isNotNull()
        wrong_id = valid_long_bytes("key") & ~null_value & ~undecodable & (long_from_bytes("key") != F.col("m.id"))
    else:
        undecodable, wrong_id = ~is_valid_utf8("value"), F.lit(False)
    lacking = {"movie_log": null_key, "text_log": null_value}.get(name, null_key | null_value)
    first_sent = F.min(F.struct("partition", "offset")).over(Window.partitionBy("topic", "key", "value", "timestamp"))
    return once.select(
        "topic", "partition", "offset", "timestamp", "replayed",
        null_key.alias("null_key"), null_value.alias("null_value"), lacking.alias("lacking"),
        F.coalesce(undecodable & ~null_value, F.lit(False)).alias("undecodable"),
        F.coalesce(wrong_id, F.lit(False)).alias("wrong_id"),
        (F.struct("partition", "offset") != first_sent).alias("retried"),
    )


def key_payload_mismatch_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose payload id differs from the record key read as a long."""
    parts = []
    for name in KEYED_LOGS:
        d = decoded_records(spark, base_dir, name).where(
            valid_long_bytes("key") & F.col("value").isNotNull() & F.col("m.error").isNull()
        )
        parts.append(
            d.select("topic", "partition", "offset", long_from_bytes("key").alias("movie_key"), F.col("m.id").alias("payload_id"))
        )
    return reduce(DataFrame.unionByName, parts).where(F.col("movie_key") != F.col("payload_id"))


def count_ratings_by_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating records grouped by the movie id inside the payload; the key is ignored."""
    d = decoded_records(spark, base_dir, "rating_log").where(
        F.col("value").isNotNull() & F.col("m.error").isNull()
    )
    return d.groupBy(F.col("m.id").alias("payload_id")).agg(F.count(F.lit(1)).alias("records"))


def ingest_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating records validated and decoded, with the reason a record is rejected."""
    d = decoded_records(spark, base_dir, "rating_log")
    reason = (
        F.when(F.col("key").isNull(), F.lit("null_key"))
        .when(~valid_long_bytes("key"), F.lit("bad_key_length"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .otherwise(F.col("m.error"))
    )
    return d.select(
        "partition",
        "offset",
        "timestamp",
        long_from_bytes("key").alias("movie_key"),
        F.col("m.id").alias("payload_id"),
        F.col("m.rating").alias("rating"),
        utc_date("timestamp").alias("event_date"),
        reason.alias("error"),
        "key",
        "value",
    )


def write_rating_table(rows: DataFrame, path: str) -> None:
    """Add rating records to a stored table, split by ``outcome`` and event date, in one pass.

    Accepted records and rejected ones, which keep their bytes and the reason, lie in folders of their
    own. Records that the table already holds are left out, so the same ingest can run again, and a
    later ingest may hold any part of the log, such as a few late ratings. Only the dates that occur in
    ``rows`` are read again.
    """
    from pyspark.errors import AnalysisException

    rejected = F.col("error").isNotNull()
    split = rows.select(
        *[c for c in rows.columns if c not in ("key", "value")],
        F.when(rejected, F.col("key")).alias("key"),
        F.when(rejected, F.col("value")).alias("value"),
        F.when(rejected, QUARANTINED).otherwise(ACCEPTED).alias("outcome"),
    )
    known = ["event_date", "partition", "offset"]
    try:
        stored = rows.sparkSession.read.schema(split.schema).parquet(path).select(*known)
        split = split.join(stored, known, "left_anti").select(*split.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    # Few files per folder, and no task with all of a large one.
    split.hint("rebalance", "outcome", "event_date").write.mode("append").partitionBy("outcome", "event_date").parquet(path)


def ingest_rating_log(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Validate and decode the raw rating log into a date-partitioned rating table.

    Rejected records are set aside with their reason: ``read_quarantined(spark, out)``.
    """
    path = out or new_work_dir(spark, "ratings-table")
    rows = ingest_rows(spark, base_dir)
    write_rating_table(rows, path)
    schema = StructType([*rows.schema.fields, StructField("outcome", StringType())])
    return spark.read.schema(schema).parquet(path).where(F.col("outcome") == ACCEPTED).select(
        "partition", "offset", "timestamp", "movie_key", "payload_id", "rating", "event_date"
    )
