"""Charts, search suggestions, merged duplicates and the daily quality report against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from logtables.functions.protobuf import MOVIE, RATING, decode_message, encode_message
from logtables.plans import discovery, logs
from logtables.sources.envelope import read_log, table_path
from tests.helpers import at, distinct_records, envelope, long_key, rows_of, table_rows
from tests.test_text import python_tokens

HOUR = 3600


def _movie(offset, movie, seconds, title, year=2000):
    return offset, long_key(movie), seconds, None if title is None else encode_message([movie, title, year], MOVIE)


def _rating(offset, movie, seconds):
    return offset, long_key(movie), seconds, encode_message([movie, 5.0], RATING)


@pytest.fixture()
def folder(spark, scratch):
    """A made-up catalog: 1, 2, 3 and 7 are one movie (through 2 and 3), 5 and 6 share a title but no year."""
    movies = [
        _movie(0, 1, 0, "The  Thing!"), _movie(1, 2, 0, "the thing"), _movie(2, 4, 0, "Thé Thing"), _movie(3, 5, 0, "Heat", 1995),
        _movie(4, 6, 0, "Heat", 1996), _movie(5, 8, 0, "?!"), _movie(6, 9, 0, "???"), _movie(7, 5, 30 * HOUR, "HEAT", 1995),
        _movie(8, 10, 0, "Heat", 0), _movie(9, 11, 0, "Heat", 0), _movie(10, 4, 40 * HOUR, None),
    ]
    ratings = [_rating(n, movie, seconds) for n, (movie, seconds) in enumerate(
        [(5, 10), (5, 20), (6, HOUR), (2, HOUR + 5), (2, 2 * HOUR), (4, 2 * HOUR), (99, 29 * HOUR), (5, 30 * HOUR), (1, 30 * HOUR)]
    )]
    ratings += [ratings[0], (100, b"short", 0, ratings[0][3]), (101, long_key(5), 0, None), (102, long_key(5), 0, b"\x11\x00")]
    catalog = [(2, "Thing", 1982), (3, "thing", 1982), (3, "Other", 1990), (7, "OTHER", 1990), (7, None, 1990), (12, None, 1990), (12, "Heat", None)]
    envelope(spark, "movies", movies).write.parquet(table_path(scratch, "movie_log"))
    envelope(spark, "ratings", ratings).write.parquet(table_path(scratch, "rating_log"))
    spark.createDataFrame(catalog, "id bigint, title string, release_year int").write.parquet(table_path(scratch, "movie_catalog"))
    return scratch


def test_duplicate_movies_are_merged_through_others(spark, folder):
    out = f"{folder}/merged"
    got = rows_of(discovery.merge_duplicate_movies(spark, folder, out))
    assert got == [(1, 1, 1), (2, 1, 2), (3, 1, 0), (7, 1, 0)]
    before = distinct_records(read_log(spark, table_path(folder, "rating_log")).collect())
    after = {r.offset: r for r in read_log(spark, out).collect()}
    assert read_log(spark, out).count() == len(before) == len(after)
    for r in before:
        kept = long_key(1) if r.key in (long_key(2), long_key(3), long_key(7)) else r.key
        assert (after[r.offset].key, after[r.offset].value, after[r.offset].timestamp) == (kept, r.value, r.timestamp)


def _valid_ratings(folder):
    found = []
    for r in distinct_records(table_rows(table_path(folder, "rating_log"))):
        if r["key"] is not None and len(r["key"]) == 8 and r["value"] is not None and decode_message(r["value"], RATING)[1] is None:
            found.append((int.from_bytes(r["key"], "big", signed=True), r["timestamp"]))
    return found


def _latest(records):
    last = {}
    for r in records:
        if r["key"] is not None and (r["key"] not in last or r["offset"] > last[r["key"]]["offset"]):
            last[r["key"]] = r
    return last


def _title(value):
    values, error = decode_message(value, MOVIE)
    return None if error else values[1]


def test_suggestions_equal_brute_force(spark, odd):
    ratings = Counter(movie for movie, _ in _valid_ratings(odd))
    matching = defaultdict(list)
    for key, r in _latest(distinct_records(table_rows(table_path(odd, "movie_log")))).items():
        title = _title(r["value"]) if r["value"] is not None and len(key) == 8 else None
        if title is not None:
            movie, text = int.from_bytes(key, "big", signed=True), " ".join(filter(None, python_tokens(title)))
            for n in range(1, min(20, len(text)) + 1):
                matching[text[:n]].append((-ratings[movie], movie, title))
    expected = [(typed, i + 1, movie, title, -n) for typed, found in matching.items() for i, (n, movie, title) in enumerate(sorted(found)[:5])]
    assert rows_of(discovery.title_suggestions(spark, odd)) == sorted(expected, key=repr)


def _chart(movies, ratings):
    """Every chart by counting all ratings of its day anew."""
    counts = defaultdict(Counter)
    for movie, time in ratings:
        hour = time.replace(minute=0, second=0, microsecond=0)
        for n in range(1, 25):
            counts[hour + timedelta(hours=n)][movie] += 1
    ranks = {time: sorted(found, key=lambda m: (-found[m], m))[:10] for time, found in counts.items()}
    by_key = defaultdict(list)
    for r in sorted(movies, key=lambda r: r["offset"]):
        if r["key"] is not None:
            earlier = by_key[r["key"]][-1][0] if by_key[r["key"]] else r["timestamp"]
            by_key[r["key"]].append((max(earlier, r["timestamp"]), r["value"]))
    rows = []
    for time, ranked in ranks.items():
        before = ranks.get(time - timedelta(hours=1), [])
        for i, movie in enumerate(ranked):
            current = [value for since, value in by_key[long_key(movie)] if since <= time][-1:]
            title = _title(current[0]) if current and current[0] is not None else None
            rows.append((datetime(*time.timetuple()[:4]), i + 1, movie, title, counts[time][movie], before.index(movie) + 1 if movie in before else None))
    return sorted(rows, key=repr)


def test_charts_equal_brute_force(spark, odd, folder):
    for tables in (odd, folder):
        expected = _chart(distinct_records(table_rows(table_path(tables, "movie_log"))), _valid_ratings(tables))
        assert rows_of(discovery.hourly_movie_chart(spark, tables)) == expected
    titles = {r.title for r in discovery.hourly_movie_chart(spark, folder).where("movie_key = 5").collect()}
    assert titles == {"Heat", "HEAT"}


def test_daily_quality_agrees_with_the_reports_on_each_fault(spark, odd):
    got = {(r.topic, r.day): r for r in logs.daily_log_quality(spark, odd).collect()}
    faults = {
        "undecodable": logs.corrupt_record_quarantine(spark, odd), "late": logs.out_of_order_records(spark, odd),
        "wrong_ids": logs.key_payload_mismatch_audit(spark, odd),
    }
    bad = {name: {(r.topic, r.partition, r.offset) for r in found.collect()} for name, found in faults.items()}
    expected = defaultdict(Counter)
    for name in logs.LOGS:
        rows = table_rows(table_path(odd, name))
        seen = set()
        copies = Counter((r["topic"], r["partition"], r["offset"]) for r in rows)
        for r in sorted(distinct_records(rows), key=lambda r: (r["partition"], r["offset"])):
            place, sent = (r["topic"], r["partition"], r["offset"]), (r["key"], r["value"], r["timestamp"])
            faulty = {fault for fault, places in bad.items() if place in places} | ({"retried"} if sent in seen else set())
            seen.add(sent)
            lacks = {column for column, name_ in (("null_keys", "key"), ("null_values", "value")) if r[name_] is None}
            allowed = {"text_log": {"null_keys"}, "movie_log": {"null_values"}}.get(name, set())
            day = expected[r["topic"], r["timestamp"].date()]
            day.update(["records", *faulty, *lacks, *([] if faulty | (lacks - allowed) else ["clean"])])
            day["replayed"] += copies[place] - 1
    assert got.keys() == expected.keys()
    for day, counts in expected.items():
        assert {c: got[day][c] for c in got[day].asDict() if c not in ("topic", "day")} == {
            c: counts[c] for c in got[day].asDict() if c not in ("topic", "day")
        }


def test_movies_out_of_reach_are_left_out_of_a_chart_before_ranking(spark):
    # Made-up counts: in hour 0, movies 1 and 2 have five ratings each; movie 3 gathers five over two hours.
    counts = [(1, 0, 5), (2, 0, 5), (3, 0, 2), (3, 20, 3), (4, 0, 1), (5, 30, 1)]
    hourly = spark.createDataFrame([(movie, at(hour * HOUR), n) for movie, hour, n in counts], "movie_key bigint, hour timestamp, n bigint")
    got = {(r.chart_time, r.movie_key): r.ratings for r in discovery._chart_candidates(hourly, top=2).collect()}
    expected = {(h, movie): 5 for h in range(1, 25) for movie in (1, 2)} | {(h, 3): 5 for h in range(21, 25)}
    expected |= {(h, 3): 3 for h in range(25, 45)} | {(h, 5): 1 for h in range(31, 55)}
    assert got == {(at(h * HOUR).replace(tzinfo=None), movie): n for (h, movie), n in expected.items()}
