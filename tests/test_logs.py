"""Raw-log jobs, payload jobs and reports against brute force on the odd tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from logtables.functions.protobuf import MOVIE, RATING, decode_message, encode_message
from logtables.plans import enrichment, logs, movies, payloads, text
from logtables.plans.outputs import read_quarantined
from logtables.sources import envelope as source
from logtables.sources.envelope import read_log, table_path
from tests.helpers import distinct_records, envelope, long_key, rows_of, table_rows
from tests.test_text import python_tokens


def _records(base, name):
    return distinct_records(table_rows(os.path.join(base, f"{name}.parquet")))


def _long(b):
    return int.from_bytes(b, "big", signed=True) if b is not None and len(b) == 8 else None


def test_decode_jobs_and_quarantine(spark, odd):
    for name, spec, job in (("movie_log", MOVIE, payloads.decode_movie_log), ("rating_log", RATING, payloads.decode_rating_log)):
        expected = {}
        for r in _records(odd, name):
            if r["value"] is None:
                expected[(r["partition"], r["offset"])] = (None, False)
            else:
                values, err = decode_message(r["value"], spec)
                expected[(r["partition"], r["offset"])] = (values[0], err is not None)
        got = {(r.partition, r.offset): (r.id, r.corrupt) for r in job(spark, odd).collect()}
        assert got == expected
    by_descriptor = payloads.decode_by_descriptor(spark, odd, "rating_log", "Rating")
    assert by_descriptor.columns == ["partition", "offset", "id", "rating", "corrupt"]
    assert by_descriptor.count() == len(_records(odd, "rating_log"))

    bad = {(r.topic, r.partition, r.offset): r.reason for r in logs.corrupt_record_quarantine(spark, odd).collect()}
    expected_bad = {}
    for name, spec in (("movie_log", MOVIE), ("rating_log", RATING)):
        for r in _records(odd, name):
            if r["value"] is not None:
                err = decode_message(r["value"], spec)[1]
                if err:
                    expected_bad[(r["topic"], r["partition"], r["offset"])] = err
    for r in _records(odd, "text_log"):
        if r["value"] is not None:
            try:
                r["value"].decode("utf-8")
            except UnicodeDecodeError:
                expected_bad[(r["topic"], r["partition"], r["offset"])] = "bad_utf8"
    assert bad == expected_bad


def test_strict_decoding_fails(spark, odd):
    try:
        payloads.decode_rating_log(spark, odd, strict=True).collect()
    except Exception as err:
        assert "undecodable payload" in str(err)
    else:
        raise AssertionError("strict decoding accepted a corrupt payload")


def test_encode_round_trips(spark, odd):
    originals = {(r["partition"], r["offset"]): r["value"] for r in _records(odd, "rating_log")}
    for r in payloads.encode_rating_rows(spark, odd).collect():
        original = originals[(r.partition, r.offset)]
        values, _ = decode_message(original, RATING)
        assert bytes(r.value) == encode_message(values, RATING)
    for r in payloads.encode_movie_catalog(spark, odd).collect():
        assert bytes(r.key) == r.id.to_bytes(8, "big", signed=True)
        assert decode_message(r.value, MOVIE) == ([r.id, r.title or "", r.release_year or 0], None)


def test_key_audits(spark, odd):
    mismatches = set()
    per_payload = Counter()
    for name, spec in (("movie_log", MOVIE), ("rating_log", RATING)):
        for r in _records(odd, name):
            if r["value"] is None:
                continue
            values, err = decode_message(r["value"], spec)
            if err:
                continue
            if name == "rating_log":
                per_payload[values[0]] += 1
            if _long(r["key"]) is not None and values[0] != _long(r["key"]):
                mismatches.add((r["topic"], r["partition"], r["offset"], _long(r["key"]), values[0]))
    got = {tuple(r) for r in logs.key_payload_mismatch_audit(spark, odd).collect()}
    assert got == mismatches
    assert {r.payload_id: r.records for r in logs.count_ratings_by_movie(spark, odd).collect()} == dict(per_payload)


def test_rekey_and_ingest(spark, odd):
    rows = _records(odd, "rating_log")
    rekeyed = {(r.partition, r.offset): r for r in logs.rekey_ratings_by_payload_id(spark, odd).collect()}
    ingested = {(r.partition, r.offset): r for r in logs.ingest_rating_log(spark, odd).collect()}
    for r in rows:
        pos = (r["partition"], r["offset"])
        if r["value"] is None:
            assert pos not in rekeyed and pos not in ingested
            continue
        values, err = decode_message(r["value"], RATING)
        assert (pos in rekeyed) == (err is None)
        if err is None:
            assert bytes(rekeyed[pos].new_key) == values[0].to_bytes(8, "big", signed=True)
        assert (pos in ingested) == (err is None and _long(r["key"]) is not None)
        if pos in ingested:
            assert ingested[pos].payload_id == values[0]
            assert ingested[pos].event_date == r["timestamp"].date()


def test_stage_laws(spark, odd):
    staged = logs.stage_ratings_by_key(spark, odd).collect()
    assert len(staged) == sum(1 for r in _records(odd, "rating_log") if r["key"] is not None)
    part_of = {}
    per_key = defaultdict(list)
    for r in staged:
        assert part_of.setdefault(bytes(r.key), r.staged_partition) == r.staged_partition
        per_key[bytes(r.key)].append(((r.source_partition, r.source_offset), r.staged_offset))
    for items in per_key.values():
        items.sort()
        assert all(a[1] < b[1] for a, b in zip(items, items[1:]))
    assert len({(r.staged_partition, r.staged_offset) for r in staged}) == len(staged)


def test_reconciliation_and_title_index(spark, odd):
    latest = {}
    for r in _records(odd, "movie_log"):
        if r["key"] is not None and (r["key"] not in latest or r["offset"] > latest[r["key"]]["offset"]):
            latest[r["key"]] = r
    table = {}
    index = Counter()
    for k, r in latest.items():
        if r["value"] is None or len(k) != 8:
            continue
        values, err = decode_message(r["value"], MOVIE)
        table[_long(k)] = None if err else (values[1], values[2])
        if not err:
            for t in python_tokens(values[1]):
                if t:
                    index[(t, _long(k))] += 1
    catalog = defaultdict(set)
    for r in table_rows(os.path.join(odd, "movie_catalog.parquet")):
        catalog[r["id"]].add((r["title"] or "", r["release_year"] or 0))
    expected = {}
    for i in set(table) | set(catalog):
        if i not in table:
            expected[i] = "only_catalog"
        elif i not in catalog:
            expected[i] = "only_table"
        elif table[i] is None:
            expected[i] = "undecodable"
        elif any(c != table[i] for c in catalog[i]):
            expected[i] = "different"
    got = {r.id: r.status for r in movies.catalog_log_reconciliation(spark, odd).collect()}
    assert got == expected
    got_index = {(r.token, r.movie_key): r.occurrences for r in movies.title_token_index(spark, odd).collect()}
    assert got_index == dict(index)


def test_trending_and_hourly_volume(spark, odd):
    daily = Counter()
    for r in _records(odd, "text_log"):
        if r["value"] is not None:
            for t in python_tokens(r["value"].decode("utf-8", "replace")):
                if t:
                    daily[(r["timestamp"].date(), t)] += 1
    expected = {
        (d, w, c, daily.get((d - timedelta(days=1), w), 0))
        for (d, w), c in daily.items()
        if c >= 20 and c >= 3 * (daily.get((d - timedelta(days=1), w), 0) + 1)
    }
    got = {(r.day, r.word, r["count"], r.prev_count) for r in text.trending_words_daily(spark, odd).collect()}
    assert got == expected

    matched = enrichment.point_in_time_rating_join(spark, odd).select(
        F.date_trunc("hour", "rating_time").alias("h")
    ).groupBy("h").count().collect()
    matched = {r.h: r["count"] for r in matched}
    records = Counter(r["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None) for r in _records(odd, "rating_log"))
    got = {r.hour: (r.records, r.matched) for r in enrichment.hourly_rating_volume(spark, odd).collect()}
    assert got == {h: (n, matched.get(h, 0)) for h, n in records.items()}


def test_a_late_rating_leaves_stored_rows_alone(spark, odd, scratch):
    rows = logs.ingest_rows(spark, odd).checkpoint()
    table = f"{scratch}/table"

    def stored():
        return spark.read.parquet(table).where("outcome = 'accepted'").count(), read_quarantined(spark, table).count()

    late = rows.where(F.col("error").isNull()).orderBy("partition", "offset").limit(1).checkpoint()
    logs.write_rating_table(rows.join(late, ["partition", "offset"], "left_anti").select(*rows.columns), table)
    before = stored()
    assert before[1] > 0
    for _ in range(2):
        logs.write_rating_table(late, table)
        assert stored() == (before[0] + 1, before[1])
    logs.write_rating_table(rows, table)
    assert stored() == (before[0] + 1, before[1]) and sum(before) + 1 == rows.count()


def test_appending_a_log_twice_adds_nothing(spark, odd, scratch):
    source = read_log(spark, table_path(odd, "rating_log"))
    for _ in range(2):
        logs.append_records(spark, source, f"{scratch}/copy")
    assert read_log(spark, f"{scratch}/copy").count() == len(_records(odd, "rating_log"))


def test_a_larger_log_is_freed_of_copies_by_more_tasks(spark, scratch, monkeypatch):
    log = envelope(spark, "t", [(n, long_key(n % 7), n, b"value") for n in range(2000)])
    path = f"{scratch}/log"
    log.union(log.where("offset % 3 = 0")).write.parquet(path)
    monkeypatch.setattr(source, "BYTES_A_TASK", 500)
    records = source.distinct_records(read_log(spark, path))
    assert records.rdd.getNumPartitions() > 20
    assert rows_of(records) == rows_of(log)
    assert source.tasks_for(log) is None


def test_the_quality_report_takes_a_larger_log_in_more_tasks(spark, scratch, monkeypatch):
    path = f"{scratch}/log"
    envelope(spark, "t", [(n, long_key(n), n, b"") for n in range(2000)]).write.parquet(path)
    monkeypatch.setattr(source, "BYTES_A_TASK", 500)
    judged = logs._with_faults(read_log(spark, path), "rating_log")
    assert "REPARTITION_BY_NUM" in judged._jdf.queryExecution().toString()
    assert judged.where("replayed = 0").count() == 2000
