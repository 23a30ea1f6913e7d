"""Jobs over the text log: word counts and their history, tokens, and line reports.

Every job reads each record once (replayed copies removed), decodes the value as UTF-8 with
invalid sequences repaired, lower-cases it and splits it into words with the rules of
:mod:`logtables.functions.text`. Tokenizing, counting and pairing are built-in expressions
and aggregates; no row passes through Python.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtables.functions.keys import long_from_bytes, long_to_bytes, utf8_bytes
from logtables.functions.text import decode_utf8, is_valid_utf8, lower_text, tokenize
from logtables.functions.time import utc_date, utc_hour
from logtables.operators.changelog import latest_by_key
from logtables.operators.counting import (
    adjacent_pairs,
    count_words,
    explode_tokens,
    running_totals,
    with_tokens,
    without_empty,
)
from logtables.operators.sketches import band_keys, jaccard, minhash_signature
from logtables.operators.staging import as_log
from logtables.session import new_work_dir
from logtables.sources.envelope import distinct_records, read_log, read_table, table_path

COUNT_TOPIC = "word-counts"

# DuckDB reference SQL over views named after the tables.
EXACT_DUPLICATE_LINES_SQL = """
SELECT value, count(*) AS copies,
       arg_min(partition, (timestamp, partition, "offset")) AS first_partition,
       arg_min("offset", (timestamp, partition, "offset")) AS first_offset
FROM (SELECT DISTINCT * FROM text_log WHERE value IS NOT NULL)
GROUP BY value HAVING count(*) >= 2
"""


def text_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_log(spark, table_path(base_dir, "text_log"))


def text_records(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Distinct text records with a non-null value, keeping the named columns."""
    keep = ["topic", "partition", "offset", "value", *[c for c in columns if c not in ("value",)]]
    log = text_log(spark, base_dir).where(F.col("value").isNotNull())
    return distinct_records(log.select(*dict.fromkeys(keep)))


def text_tokens(spark: SparkSession, base_dir: str, *columns: str, keep_empty: bool = True) -> DataFrame:
    """One row per token of every distinct text record: the named columns, pos and word."""
    lines = with_tokens(text_records(spark, base_dir, *columns), keep_empty=keep_empty)
    return explode_tokens(lines.select(*columns, "tokens"))


def word_count_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count every word in the whole text log; the empty token counts as a word."""
    return count_words(text_tokens(spark, base_dir))


def word_count_history(spark: SparkSession, base_dir: str, bucket_seconds: int = 60) -> DataFrame:
    """Every word occurrence with its word's running count at that point.

    Occurrences are ordered by their record's (timestamp, partition, offset) and then by
    position. The running count is computed per word in time buckets, so a frequent word
    is never sorted whole in one task.
    """
    tokens = text_tokens(spark, base_dir, "timestamp", "partition", "offset")
    counted = running_totals(
        tokens,
        "word",
        ["timestamp", "partition", "offset", "pos"],
        bucket_seconds=bucket_seconds,
    )
    return counted.select(
        "partition", "offset", F.col("pos").cast("int").alias("pos"), "word", F.col("running_count").alias("count")
    )


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text line's lower-cased word tokens with positions, one row per token."""
    tokens = text_tokens(spark, base_dir, "partition", "offset")
    return tokens.select("partition", "offset", F.col("pos").cast("int").alias("pos"), F.col("word").alias("token"))


def lowercase_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text line decoded and lower-cased the locale-independent way; null stays null."""
    records = distinct_records(text_log(spark, base_dir).select("topic", "partition", "offset", "value"))
    line = decode_utf8("value")
    return records.select("partition", "offset", line.alias("line"), lower_text(line).alias("lowered"))


def read_text_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text log as lines of text, invalid UTF-8 repaired instead of failing."""
    records = distinct_records(
        text_log(spark, base_dir).select("topic", "partition", "offset", "timestamp", "key", "value")
    )
    return records.select(
        "partition",
        "offset",
        "timestamp",
        decode_utf8("key").alias("key_text"),
        decode_utf8("value").alias("line"),
    )


def top_words(spark: SparkSession, base_dir: str, top: int = 100) -> DataFrame:
    """The most frequent non-empty words, ranked by count then word."""
    counts = word_count_batch(spark, base_dir).where(F.col("word") != "")
    ordering = [F.col("count").desc(), F.col("word").asc()]
    best = counts.orderBy(*ordering).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*ordering)).alias("rank"), "word", "count")


def distinct_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact totals: distinct records, tokens, distinct words and empty tokens."""
    records = distinct_records(text_log(spark, base_dir).select("topic", "partition", "offset", "value"))
    tokens = explode_tokens(with_tokens(records).select("tokens"))
    token_totals = tokens.agg(
        F.count(F.lit(1)).alias("tokens"),
        F.count_distinct("word").alias("distinct_words"),
        F.count_if(F.col("word") == "").alias("empty_tokens"),
    )
    n_records = records.select(F.count(F.lit(1))).scalar()
    return token_totals.select(n_records.alias("records"), "tokens", "distinct_words", "empty_tokens")


def line_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per text line: bytes, characters after decoding, tokens, and whether it was valid UTF-8."""
    records = text_records(spark, base_dir)
    line = decode_utf8("value")
    return records.select(
        "partition",
        "offset",
        F.length("value").alias("bytes"),
        F.char_length(line).alias("chars"),
        F.size(tokenize(line)).alias("tokens"),
        is_valid_utf8("value").alias("valid_utf8"),
    )


def bigram_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each pair of consecutive non-empty words within a line."""
    lines = with_tokens(text_records(spark, base_dir))
    pairs = lines.select(F.explode(adjacent_pairs(without_empty("tokens"))).alias("p"))
    return pairs.groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second")).agg(
        F.count(F.lit(1)).alias("count")
    )


def document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per word, the number of lines containing it and its inverse document frequency."""
    lines = with_tokens(text_records(spark, base_dir))
    n_lines = lines.select(F.count(F.lit(1))).scalar()
    present = lines.select(F.explode(F.array_distinct(without_empty("tokens"))).alias("word"))
    df = present.groupBy("word").agg(F.count(F.lit(1)).alias("lines"))
    return df.select("word", "lines", F.ln(n_lines / F.col("lines")).alias("idf"))


def exact_duplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values held by two or more records, with copies and the earliest record."""
    records = text_records(spark, base_dir, "timestamp")
    first = F.min_by(
        F.struct("partition", "offset"), F.struct("timestamp", "partition", "offset")
    )
    grouped = records.groupBy("value").agg(F.count(F.lit(1)).alias("copies"), first.alias("first"))
    return grouped.where(F.col("copies") >= 2).select(
        "value", "copies", F.col("first.partition").alias("first_partition"), F.col("first.offset").alias("first_offset")
    )


def trending_words_daily(
    spark: SparkSession, base_dir: str, min_count: int = 20, ratio: int = 3
) -> DataFrame:
    """Words whose count on a UTC day is at least ``min_count`` and ``ratio`` times
    (the previous day's count + 1)."""
    tokens = text_tokens(spark, base_dir, "timestamp", keep_empty=False)
    daily = tokens.groupBy(utc_date("timestamp").alias("day"), "word").agg(F.count(F.lit(1)).alias("count"))
    prev = daily.select(F.date_add("day", 1).alias("day"), "word", F.col("count").alias("prev_count"))
    return (
        daily.join(prev, ["day", "word"], "left")
        .select("day", "word", "count", F.coalesce("prev_count", F.lit(0)).alias("prev_count"))
        .where((F.col("count") >= min_count) & (F.col("count") >= ratio * (F.col("prev_count") + 1)))
    )


def document_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The word count over the shared documents table's text; every row counts."""
    docs = read_table(spark, base_dir, "documents").select(tokenize("text").alias("tokens"))
    return count_words(explode_tokens(docs))


def count_log_records(counts: DataFrame) -> DataFrame:
    """Word counts as count-log records: the word's UTF-8 bytes and the count as a long."""
    return counts.select(utf8_bytes("word").alias("key"), long_to_bytes("count").alias("value"))


def count_log_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode word counts as string-keyed, long-valued records and decode them back."""
    counts = word_count_batch(spark, base_dir)
    encoded = counts.select("word", utf8_bytes("word").alias("key"), long_to_bytes("count").alias("value"))
    return encoded.select(
        "word",
        decode_utf8("key").alias("decoded_word"),
        long_from_bytes("value").alias("decoded_count"),
    )


def write_count_changelog(spark: SparkSession, counts: DataFrame, partitions: int = 8) -> str:
    """Write word counts as a changelog log in the envelope schema; returns its folder.

    Records are hash-partitioned by key into ``partitions`` log partitions.
    """
    path = new_work_dir(spark, "word-count-log")
    as_log(count_log_records(counts), COUNT_TOPIC, partitions).write.parquet(path)
    return path


def word_count_changelog_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts published as a keyed binary log, reduced to the last record per key."""
    path = write_count_changelog(spark, word_count_batch(spark, base_dir))
    latest = latest_by_key(read_log(spark, path), columns=["value", "partition", "offset"])
    return latest.select("key", "value")


def hourly_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens counted per UTC hour of their record's timestamp and word, over the whole log:
    the batch form of the windowed streaming count, for backfills and checks."""
    tokens = text_tokens(spark, base_dir, "timestamp")
    return tokens.groupBy(utc_hour("timestamp").alias("window_start"), "word").agg(
        F.count(F.lit(1)).alias("count")
    )


def approx_distinct_words(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct tokens (the empty one included), by HyperLogLog++ in one
    pass with a fixed-size sketch per task.

    A replayed copy adds only tokens the sketch has already seen, so no dedupe shuffle is
    needed: the log is scanned, tokenized and sketched in one pass.
    """
    lines = with_tokens(text_log(spark, base_dir).where(F.col("value").isNotNull()).select("value"))
    tokens = explode_tokens(lines.select("tokens"))
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("double").alias("estimate"))


def approx_word_heavy_hitters(
    spark: SparkSession, base_dir: str, report_share: float = 0.0045, tracked: int = 10_000
) -> DataFrame:
    """Frequent non-empty words with approximate counts, in one pass.

    Spark's frequent-items sketch follows ``tracked`` words, which keeps every estimate within
    3.5 / ``tracked`` of N, the number of tokens, of the true count. Words whose estimate reaches ``report_share`` of N are
    reported, which includes every word at 0.5% of N and no word below 0.4%.
    """
    tokens = text_tokens(spark, base_dir, keep_empty=False)
    most = math.ceil(1 / report_share)  # so many words can reach the share at most
    summary = tokens.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"))
    words = summary.select("n", F.inline("top").alias("word", "estimate"))
    return words.where(F.col("estimate") >= F.col("n") * report_share).select("word", "estimate")


def near_duplicate_lines(
    spark: SparkSession, base_dir: str, threshold: float = 0.8, bands: int = 20, rows: int = 5
) -> DataFrame:
    """Pairs of text lines whose sets of word triples have Jaccard similarity >= threshold.

    Lines with identical sets are first collapsed into one set; their records pair with
    each other at similarity 1. Distinct sets are compared by MinHash signatures with
    ``bands`` bands of ``rows`` rows: sets sharing a band bucket are candidates, and each
    candidate is checked with its exact similarity before its records are paired. A pair of
    sets at 0.8 becomes a candidate with probability 1 - (1 - 0.8^rows)^bands, above 99.9%
    with the defaults. Re-sent copies of a line thus cost one pair each, not one per band.
    """
    lines = with_tokens(text_records(spark, base_dir), keep_empty=False)
    n = F.size("tokens")
    shingles = F.array_sort(F.array_distinct(
        F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.concat_ws(" ", F.slice("tokens", i, 3)))
    ))
    # A set is named by two independent 64-bit hashes of its sorted shingles; joins run on
    # these longs, never on the arrays themselves.
    members = lines.where(n >= 3).select(
        "partition",
        "offset",
        shingles.alias("canon"),
        F.xxhash64(shingles).alias("h1"),
        F.xxhash64(F.lit(1), shingles).alias("h2"),
    )
    # One row per distinct set, named by its first record; records carry only that name.
    reps = members.groupBy("h1", "h2").agg(
        F.min(F.struct("partition", "offset")).alias("rep"), F.first("canon").alias("canon")
    )
    named = members.join(reps.select("h1", "h2", "rep"), ["h1", "h2"]).select("partition", "offset", "rep")
    hashes = F.transform("canon", lambda s: F.xxhash64(s))
    banded = (
        reps.withColumn("sig", minhash_signature(hashes, bands * rows))
        .select("rep", F.explode(band_keys(F.col("sig"), bands, rows)).alias("b"))
        .select("rep", "b.band", "b.bucket")
    )
    a = banded.select(F.col("rep").alias("rep_a"), F.col("band").alias("band_a"), F.col("bucket").alias("bucket_a"))
    b = banded.select(F.col("rep").alias("rep_b"), F.col("band").alias("band_b"), F.col("bucket").alias("bucket_b"))
    candidates = (
        a.join(b, (F.col("band_a") == F.col("band_b")) & (F.col("bucket_a") == F.col("bucket_b"))
               & (F.col("rep_a") < F.col("rep_b")))
        .select("rep_a", "rep_b")
        .distinct()
    )
    ca = reps.select(F.col("rep").alias("rep_a"), F.col("canon").alias("canon_a"))
    cb = reps.select(F.col("rep").alias("rep_b"), F.col("canon").alias("canon_b"))
    set_pairs = (
        candidates.join(ca, "rep_a").join(cb, "rep_b")
        .select("rep_a", "rep_b", jaccard(F.col("canon_a"), F.col("canon_b")).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    ma = named.select(F.col("partition").alias("p1"), F.col("offset").alias("o1"), F.col("rep").alias("rep_a"))
    mb = named.select(F.col("partition").alias("p2"), F.col("offset").alias("o2"), F.col("rep").alias("rep_b"))
    across = set_pairs.join(ma, "rep_a").join(mb, "rep_b").select("p1", "o1", "p2", "o2", "similarity")
    within = ma.join(mb, (F.col("rep_a") == F.col("rep_b")) & (F.struct("p1", "o1") < F.struct("p2", "o2"))).select(
        "p1", "o1", "p2", "o2", F.lit(1.0).alias("similarity")
    )
    first = F.struct("p1", "o1") < F.struct("p2", "o2")
    pairs = across.unionByName(within)
    return pairs.select(
        F.when(first, F.col("p1")).otherwise(F.col("p2")).alias("a_partition"),
        F.when(first, F.col("o1")).otherwise(F.col("o2")).alias("a_offset"),
        F.when(first, F.col("p2")).otherwise(F.col("p1")).alias("b_partition"),
        F.when(first, F.col("o2")).otherwise(F.col("o1")).alias("b_offset"),
        "similarity",
    )