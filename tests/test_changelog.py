"""Changelog tables and the point-in-time join, on hand-made logs and against brute force.

The hand-made logs walk through the join rules: a rating before the movie exists, updates
that never revise earlier output, ties between a movie update and a rating, deletes and
re-inserts, a payload id that differs from its key, an empty movie (all defaults), null
keys and values, a backdated update, and corrupt payloads that match or never match.
"""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logtables.functions.protobuf import MOVIE, RATING, decode_message, encode_message
from logtables.operators import changelog as cl
from logtables.operators.enrichment import accepted, point_in_time_ratings, quarantined, snapshot_ratings
from logtables.plans import enrichment, movies
from tests.helpers import distinct_records, envelope, long_key, table_rows

# Made up for the test: a payload cut off inside its first varint.
CORRUPT = bytes.fromhex("08a6")


def movie(i, title, year):
    return encode_message([i, title, year], MOVIE)


def rating(i, r):
    return encode_message([i, r], RATING)


TABLE = [
    (0, long_key(1), 10, movie(1, "A", 2000)),
    (1, long_key(1), 30, movie(1, "B", 2001)),
    (2, long_key(1), 50, None),
    (3, long_key(1), 70, movie(1, "C", 2002)),
    (4, long_key(2), 10, movie(99, "D", 2003)),
    (5, long_key(3), 10, b""),
    (6, None, 10, movie(4, "E", 2004)),
    (7, long_key(5), 40, movie(5, "F", 2005)),
    (8, long_key(5), 20, movie(5, "G", 2006)),
    (9, long_key(6), 10, CORRUPT),
]

EVENTS = [
    (0, long_key(1), 5, rating(1, 1.0)),
    (1, long_key(1), 20, rating(1, 2.0)),
    (2, long_key(1), 30, rating(1, 3.0)),
    (3, long_key(1), 60, rating(1, 4.0)),
    (4, long_key(1), 80, rating(1, 5.0)),
    (5, long_key(2), 20, rating(2, 6.0)),
    (6, long_key(3), 20, rating(3, 7.0)),
    (7, None, 20, rating(4, 8.0)),
    (8, long_key(1), 20, None),
    (9, long_key(5), 45, rating(5, 9.0)),
    (10, long_key(7), 20, CORRUPT),
]

EXPECTED = {
    1: (1, "A", 2000, 2.0),
    2: (1, "B", 2001, 3.0),
    4: (1, "C", 2002, 5.0),
    5: (99, "D", 2003, 6.0),
    6: (0, "", 0, 7.0),
    9: (5, "G", 2006, 9.0),
}


@pytest.fixture()
def logs(spark):
    return envelope(spark, "movies", TABLE), envelope(spark, "ratings", EVENTS)


def test_latest_table_keeps_last_offsets(logs):
    table, _ = logs
    assert sorted(r.offset for r in cl.latest_by_key(table).collect()) == [3, 4, 5, 8, 9]
    compacted = cl.latest_by_key(table, keep_deletes=True)
    assert sorted(r.offset for r in compacted.collect()) == [3, 4, 5, 8, 9]


def test_point_in_time_join_rules(logs):
    table, events = logs
    rows = accepted(point_in_time_ratings(table, events)).collect()
    got = {r.rating_offset: (r.id, r.title, r.release_year, r.rating) for r in rows}
    assert got == EXPECTED
    assert {r.rating_offset: r.version_offset for r in rows}[9] == 8


def test_matched_corrupt_payload_is_quarantined(spark, logs):
    table, events = logs
    extra = envelope(spark, "ratings", [(11, long_key(6), 20, rating(6, 1.0))])
    rows = point_in_time_ratings(table, events.unionByName(extra))
    bad = quarantined(rows).collect()
    assert [(r.rating_offset, r.error) for r in bad] == [(11, "movie:truncated")]
    assert {r.rating_offset for r in accepted(rows).collect()} == set(EXPECTED)


def test_snapshot_join_uses_final_table(logs):
    table, events = logs
    got = {r.rating_offset: (r.title, r.rating) for r in accepted(snapshot_ratings(table, events)).collect()}
    assert got == {
        0: ("C", 1.0), 1: ("C", 2.0), 2: ("C", 3.0), 3: ("C", 4.0), 4: ("C", 5.0),
        5: ("D", 6.0), 6: ("", 7.0), 9: ("G", 9.0),
    }


def test_version_intervals_do_not_depend_on_blocks(spark):
    rng = random.Random(3)
    rows = []
    for k in range(6):
        t = 0
        for off in range(rng.randint(1, 40)):
            t += rng.choice([-30, -5, 0, 0, 5, 20, 60])
            rows.append((off * 3 + k, long_key(k), 100 + t, rng.choice([None, b"", b"x", b"y"])))
    log = envelope(spark, "movies", rows)
    cols = ["key", "offset", "valid_from", "valid_to"]
    one_block = sorted(tuple(r) for r in cl.with_effective_time(log, block=1 << 40).select(*cols).collect())
    tiny_blocks = sorted(tuple(r) for r in cl.with_effective_time(log, block=4).select(*cols).collect())
    assert one_block == tiny_blocks
    # Brute force: effective time is the running max; valid_to is the next record's.
    by_key = defaultdict(list)
    for r in log.collect():
        by_key[r.key].append(r)
    expected = []
    for k, recs in by_key.items():
        recs.sort(key=lambda r: r.offset)
        effs, m = [], None
        for r in recs:
            m = r.timestamp if m is None else max(m, r.timestamp)
            effs.append(m)
        for i, r in enumerate(recs):
            expected.append((k, r.offset, effs[i], effs[i + 1] if i + 1 < len(recs) else None))
    assert one_block == sorted(expected)


# Brute force on the odd tables, straight from the rules.


def _records(path):
    return distinct_records(table_rows(path))


def brute_point_in_time(base):
    movies_by_key = defaultdict(list)
    for r in _records(os.path.join(base, "movie_log.parquet")):
        if r["key"] is not None:
            movies_by_key[r["key"]].append(r)
    versions = {}
    for k, recs in movies_by_key.items():
        recs.sort(key=lambda r: r["offset"])
        m = None
        out = []
        for r in recs:
            m = r["timestamp"] if m is None else max(m, r["timestamp"])
            out.append((m, r["offset"], r["value"]))
        versions[k] = out
    result = {}
    for r in _records(os.path.join(base, "rating_log.parquet")):
        if r["key"] is None or r["value"] is None or r["key"] not in versions:
            continue
        current = [v for v in versions[r["key"]] if v[0] <= r["timestamp"]]
        if not current:
            continue
        eff, offset, value = max(current, key=lambda v: (v[0], v[1]))
        if value is None:
            continue
        (mid, title, year), merr = decode_message(value, MOVIE)
        (_, score), rerr = decode_message(r["value"], RATING)
        if merr or rerr:
            continue
        result[(r["partition"], r["offset"])] = (mid, title, year, score, offset)
    return result


def _same(a, b):
    return a == b or (a != a and b != b)


def test_point_in_time_join_matches_brute_force(spark, odd):
    expected = brute_point_in_time(odd)
    got = {
        (r.rating_partition, r.rating_offset): (r.id, r.title, r.release_year, r.rating, r.version_offset)
        for r in enrichment.point_in_time_rating_join(spark, odd).collect()
    }
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert all(_same(x, y) for x, y in zip(got[k], v)), k


def test_misses_and_matches_cover_all_ratings(spark, odd):
    matched = enrichment.point_in_time_rating_join(spark, odd).select("rating_partition", "rating_offset")
    misses = enrichment.join_miss_report(spark, odd)
    total = len(_records(os.path.join(odd, "rating_log.parquet")))
    assert matched.count() + misses.count() == total
    reasons = {r.reason for r in misses.select("reason").distinct().collect()}
    assert reasons <= {"null_key", "null_value", "unknown_key", "before_first_version", "deleted", "undecodable"}
    assert misses.join(matched, (F.col("partition") == F.col("rating_partition")) & (F.col("offset") == F.col("rating_offset"))).count() == 0


def test_latest_and_as_of_match_brute_force(spark, odd):
    recs = [r for r in _records(os.path.join(odd, "movie_log.parquet")) if r["key"] is not None]
    last = {}
    for r in recs:
        if r["key"] not in last or r["offset"] > last[r["key"]]["offset"]:
            last[r["key"]] = r
    expected = {k: r["offset"] for k, r in last.items() if r["value"] is not None}
    got = {bytes(r.key): r.offset for r in movies.latest_movie_table(spark, odd).collect()}
    assert got == expected
    stream_got = {bytes(r.key): r.offset for r in movies.movie_table_upsert_merge(spark, odd, batches=3).collect()}
    assert stream_got == expected

    at = movies.TABLE_AS_OF
    by_key = defaultdict(list)
    for r in recs:
        by_key[r["key"]].append(r)
    as_of = {}
    for k, rs in by_key.items():
        rs.sort(key=lambda r: r["offset"])
        m, best = None, None
        for r in rs:
            m = r["timestamp"] if m is None else max(m, r["timestamp"])
            if m <= at:
                best = r
        if best is not None and best["value"] is not None:
            as_of[k] = best["offset"]
    assert {bytes(r.key): r.offset for r in movies.movie_table_as_of(spark, odd).collect()} == as_of


def test_previous_record_does_not_depend_on_blocks(spark):
    rng = random.Random(5)
    rows = []
    for k in range(5):
        for off in range(rng.randint(1, 30)):
            rows.append((off * 5 + k, long_key(k), off, rng.choice([None, b"", b"x", b"y"])))
    log = envelope(spark, "movies", rows)
    cols = ["key", "offset", "previous"]
    big = sorted(tuple(r) for r in cl.with_previous(log, block=1 << 40).select(*cols).collect())
    tiny = sorted(tuple(r) for r in cl.with_previous(log, block=3).select(*cols).collect())
    assert big == tiny
    by_key = defaultdict(list)
    for off, key, _, value in rows:
        by_key[key].append((off, value))
    expected = []
    for key, recs in by_key.items():
        recs.sort()
        for i, (off, _) in enumerate(recs):
            expected.append((key, off, None if i == 0 else (recs[i - 1][1],)))
    got = [(k, o, None if p is None else (p.value,)) for k, o, p in big]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_version_changes_match_brute_force(spark, odd):
    by_key = defaultdict(list)
    for r in _records(os.path.join(odd, "movie_log.parquet")):
        if r["key"] is not None:
            by_key[r["key"]].append(r)
    expected = {}
    for key, recs in by_key.items():
        recs.sort(key=lambda r: r["offset"])
        prev = None
        for i, r in enumerate(recs):
            if r["value"] is None:
                change = "delete"
            elif i == 0 or prev is None:
                change = "insert"
            else:
                a, err_a = decode_message(r["value"], MOVIE)
                b, err_b = decode_message(prev, MOVIE)
                if err_a or err_b:
                    change = "repeat" if r["value"] == prev else "update"
                else:
                    change = "update" if a != b else "repeat"
            expected[(r["partition"], r["offset"])] = change
            prev = r["value"]
    got = {(r.partition, r.offset): r.change for r in movies.movie_version_changes(spark, odd).collect()}
    assert got.keys() == expected.keys()
    assert got == expected


def test_applying_an_old_batch_again_brings_no_deleted_key_back(spark):
    schema = "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    batches = [spark.createDataFrame([(b"k", value, 0, at, None)], schema) for at, value in enumerate([b"v", None])]
    table = None
    for batch in [*batches, batches[0]]:
        table = cl.merge_changelog_batch(table, batch)
        assert table.count() == 1
    assert table.first()["value"] is None
