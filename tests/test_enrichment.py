"""Rating enrichment jobs: quarantined bytes, span sizes, staged logs, corrections, catalog changes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logtables.functions.protobuf import MOVIE, RATED_MOVIE, RATING, decode_message, encode_message
from logtables.operators.asof import by_day_keys
from logtables.operators.staging import stage_by_key
from logtables.plans import enrichment, movies, payloads
from logtables.plans.outputs import read_quarantined
from logtables.sources.envelope import read_log, table_path
from tests.helpers import envelope, long_key, rows_of
from tests.test_changelog import CORRUPT, EVENTS, TABLE

# With a rating of the movie whose payload is cut off, and a cut-off rating of a sound one.
RATINGS = [*EVENTS, (100, long_key(6), 20, encode_message([6, 5.5], RATING)), (101, long_key(2), 20, CORRUPT)]


@pytest.fixture()
def folder(spark, scratch):
    envelope(spark, "movies", TABLE).write.parquet(table_path(scratch, "movie_log"))
    envelope(spark, "ratings", RATINGS).write.parquet(table_path(scratch, "rating_log"))
    return scratch


def test_nine_ratings_of_five_movies(spark, scratch):
    catalog = {
        294: ("Die Hard", 1988, [8.2, 8.5]), 354: ("Tree of Life", 2011, [9.9, 9.7]),
        782: ("A Walk in the Clouds", 1995, [7.8, 7.7]), 128: ("The Big Lebowski", 1998, [8.7, 8.4]),
        780: ("Super Mario Bros", 1993, [2.1]),
    }
    movie_rows = [(n, long_key(i), 0, encode_message([i, t, y], MOVIE)) for n, (i, (t, y, _)) in enumerate(catalog.items())]
    scores = [(i, score) for i, (_, _, given) in catalog.items() for score in given]
    rating_rows = [(n, long_key(i), 1, encode_message([i, score], RATING)) for n, (i, score) in enumerate(scores)]
    envelope(spark, "movies", movie_rows).write.parquet(table_path(scratch, "movie_log"))
    envelope(spark, "ratings", rating_rows).write.parquet(table_path(scratch, "rating_log"))
    got = enrichment.enrich_ratings_replay(spark, scratch).orderBy("rating_offset").collect()
    assert [decode_message(r.value, RATED_MOVIE)[0] for r in got] == [[i, *catalog[i][:2], score] for i, score in scores]


def test_quarantine_keeps_both_payloads(spark, folder):
    events = {offset: value for offset, _, _, value in RATINGS}
    versions = {value for _, _, _, value in TABLE}
    for name, job in {"log": enrichment.enrich_ratings_replay, "rows": enrichment.point_in_time_rating_join}.items():
        out = f"{folder}/{name}"
        job(spark, folder, out)
        bad = read_quarantined(spark, out).collect()
        assert len(bad) >= 2
        for r in bad:
            offset = r["offset"] if name == "log" else r["rating_offset"]
            assert bytes(r.value) == events[offset] and bytes(r.movie_value) in versions
            assert CORRUPT in (bytes(r.value), bytes(r.movie_value)) and r.error


def test_a_long_lasting_version_is_repeated_only_for_days_with_events(spark):
    versions = spark.createDataFrame(
        [(b"k", "2026-03-02 10:00", "2026-03-05 10:00", 1), (b"k", "2026-03-05 10:00", None, 2), (b"other", "2026-03-02 10:00", None, 3)],
        "_vkey binary, _vfrom string, _vto string, n int",
    ).withColumns({c: F.col(c).cast("timestamp") for c in ("_vfrom", "_vto")})
    events = spark.createDataFrame(
        [(b"k", "2026-03-04 10:00"), (b"k", "2026-03-05 09:00"), (b"k", "2126-03-05 09:00"), (None, "2026-03-04 10:00")],
        "key binary, timestamp string",
    ).withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    _, spans, _ = by_day_keys(events, versions, "key", "timestamp")
    assert sorted(r.n for r in spans.collect()) == [1, 1, 1, 2, 2, 3]


def test_staging_changes_no_result(spark, folder):
    assert rows_of(enrichment.enrich_staged_ratings(spark, folder)) == rows_of(enrichment.enrich_ratings_replay(spark, folder))


def test_staged_offsets_are_unique_for_large_source_offsets(spark, scratch):
    log = envelope(spark, "ratings", [(offset, long_key(1), 0, b"") for offset in (0, 1 << 40, (1 << 40) + 1)])
    log = log.union(log.withColumn("partition", F.lit(1)))
    staged = stage_by_key(spark, log, f"{scratch}/staged", 4).orderBy("source_partition", "source_offset").collect()
    offsets = [r.offset for r in staged]
    assert len(set(offsets)) == 6 and offsets == sorted(offsets)


def test_corrections_turn_the_published_log_into_the_current_one(spark, odd):
    def typed(df):
        return {(r.rating_partition, r.rating_offset): bytes(r.value) for r in df.collect()}

    log = typed(enrichment.enrich_ratings_replay(spark, odd))
    for r in enrichment.restate_rated_movies(spark, odd).collect():
        position = (r.rating_partition, r.rating_offset)
        assert (position in log) == (r.change != "added") and (r.value is None) == (r.change == "withdrawn")
        log[position] = r.value and bytes(r.value)
    expected = {
        (r.rating_partition, r.rating_offset): encode_message([r.id, r.title, r.release_year, r.rating], RATED_MOVIE)
        for r in enrichment.enrich_ratings_snapshot(spark, odd).collect()
    }
    assert {position: value for position, value in log.items() if value is not None} == expected


def test_published_catalog_changes_leave_nothing_to_publish(spark, odd, scratch):
    log = table_path(scratch, "movie_log")
    read_log(spark, table_path(odd, "movie_log")).write.parquet(log)
    spark.read.parquet(table_path(odd, "movie_catalog")).write.parquet(table_path(scratch, "movie_catalog"))
    changes = movies.publish_catalog_changes(spark, scratch)
    assert changes.count() > 0
    [written] = {path.rsplit("/", 1)[0] for path in changes.inputFiles()}
    read_log(spark, written).write.mode("append").parquet(log)
    assert movies.publish_catalog_changes(spark, scratch).count() == 0


def test_schema_drift_names_undeclared_and_retyped_fields(spark, small, scratch):
    # Made up for the test: a title sent twice, a field 4 nobody declared, a year sent as a string.
    sent = [bytes.fromhex("0801120141120142"), bytes.fromhex("08012005"), bytes.fromhex("1a0139"), CORRUPT, None]
    envelope(spark, "movies", [(n, long_key(n), n, v) for n, v in enumerate(sent)]).write.parquet(table_path(scratch, "movie_log"))
    envelope(spark, "ratings", []).write.parquet(table_path(scratch, "rating_log"))
    spark.read.parquet(table_path(small, "message_fields")).write.parquet(table_path(scratch, "message_fields"))
    got = payloads.payload_schema_drift(spark, scratch)
    assert rows_of(got, "message", "tag", "wire_type", "field", "status", "records") == [
        ("Movie", 1, 0, "id", "declared", 2), ("Movie", 2, 2, "title", "declared", 1),
        ("Movie", 3, 2, "release_year", "retyped", 1), ("Movie", 4, 0, None, "undeclared", 1),
    ]


def test_both_payloads_of_a_pair_take_one_python_step(spark):
    """Each step has a Python worker of its own for every core."""
    from logtables.operators.enrichment import decode_pairs

    pairs = spark.range(3).selectExpr("CAST(NULL AS binary) AS value", "CAST('' AS binary) AS movie_value")
    plan = decode_pairs(pairs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
