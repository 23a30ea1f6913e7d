"""Streaming jobs against their batch equivalents, over several micro-batches and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from logtables.operators.enrichment import accepted, point_in_time_ratings
from logtables.operators.offsets import SEEN_SCHEMA, new_records
from logtables.plans import streams, text
from logtables.sources import envelope as source
from logtables.sources.envelope import read_log, read_log_stream, table_path
from logtables.sources.folders import names_in
from logtables.streaming.arrivals import hold_back, read_arrivals
from logtables.streaming.sinks import StoredChanges, updates_never_fall
from tests.helpers import envelope
from tests.test_changelog import EVENTS, EXPECTED, TABLE

ONCE = {"availableNow": True}


def _write_parts(df, folder, parts):
    """Write a log as ``parts`` files, each a consecutive offset range of every partition."""
    bounds = df.groupBy("partition").agg(F.max("offset").alias("_max"))
    part = F.floor(F.col("offset") * parts / (F.col("_max") + 1))
    sliced = df.join(bounds, "partition").withColumn("_part", part)
    for i in range(parts):
        sliced.where(F.col("_part") == i).select(*df.columns).coalesce(1).write.mode("append").parquet(folder)


def _undo_last_commit(checkpoint):
    commits = os.path.join(checkpoint.removeprefix("file:"), "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_live_join_equals_replay_in_one_batch(spark, scratch):
    movies = envelope(spark, "movies", TABLE)
    ratings = envelope(spark, "ratings", EVENTS)
    movies.coalesce(1).write.parquet(f"{scratch}/logs/movie_log.parquet")
    ratings.coalesce(1).write.parquet(f"{scratch}/logs/rating_log.parquet")
    got = streams.enrich_ratings_stream_into(spark, f"{scratch}/logs", f"{scratch}/run", typed=True)
    rows = {r.rating_offset: (r.id, r.title, r.release_year, r.rating) for r in got.collect()}
    assert rows == EXPECTED


def test_live_join_over_micro_batches_and_restart(spark, scratch, small):
    """Records arrive in several files; the stream stops, crashes after a sink write, and
    resumes. Every matched rating appears exactly once, as in the replay of the same input
    cut into the same arrivals."""
    logs = f"{scratch}/logs"
    movies = read_log(spark, table_path(small, "movie_log"))
    ratings = read_log(spark, table_path(small, "rating_log"))
    movies.coalesce(1).write.parquet(f"{logs}/movie_log.parquet")
    _write_parts(ratings, f"{logs}/rating_log.parquet", 1)
    root = f"{scratch}/run"
    streams.enrich_ratings_stream_into(spark, logs, root, trigger=ONCE, max_files=1)
    _undo_last_commit(f"{root}/checkpoint")
    out = streams.enrich_ratings_stream_into(spark, logs, root, trigger=ONCE, max_files=1)
    keys = out.select("rating_partition", "rating_offset")
    assert keys.count() == keys.distinct().count()
    expected = accepted(point_in_time_ratings(movies, ratings)).select("rating_partition", "rating_offset")
    assert keys.count() == expected.count()
    assert keys.subtract(expected).count() == 0


def test_word_count_stream_over_batches_with_restart(spark, scratch, small):
    logs = f"{scratch}/logs"
    log = read_log(spark, table_path(small, "text_log"))
    _write_parts(log, f"{logs}/text_log.parquet", 3)
    root = f"{scratch}/run"
    streams.word_count_stream_into(spark, logs, root, trigger=ONCE, max_files=1)
    _undo_last_commit(f"{root}/checkpoint")
    log.coalesce(1).write.mode("append").parquet(f"{logs}/text_log.parquet")  # replayed copies arrive
    final = streams.word_count_stream_into(spark, logs, root, trigger=ONCE, max_files=1)
    expected = {r.word: r["count"] for r in text.word_count_batch(spark, small).collect()}
    assert {r.word: r["count"] for r in final.collect()} == expected
    changes = streams.published_word_counts(read_log_stream(spark, f"{logs}/text_log.parquet"), root).changes()
    assert changes.select("batch_id").distinct().count() >= 3
    assert updates_never_fall(changes, ["word"], "count").count() == 0


def test_latest_table_stream_equals_batch(spark, scratch, odd):
    from logtables.plans import movies

    got = streams.latest_movie_table_stream(spark, odd)
    expected = movies.latest_movie_table(spark, odd)
    assert got.count() == expected.count()
    assert got.subtract(expected).count() == 0


def _random_logs(draw_seed: int):
    import random

    from logtables.functions.protobuf import MOVIE, RATING, encode_message
    from tests.helpers import long_key

    rng = random.Random(draw_seed)
    movie_rows, rating_rows = [], []
    for k in range(4):
        t = rng.randint(0, 50)
        for i in range(rng.randint(1, 6)):
            t += rng.choice([-20, -5, 0, 5, 15, 40])
            # Made-up movie records: deletes, empty movies, versions and a corrupt payload.
            value = rng.choice([None, b"", encode_message([k, f"m{k}v{i}", 1990 + i], MOVIE), bytes.fromhex("08a6")])
            movie_rows.append((i * 10 + k, long_key(k), max(t, 0), value))
    for j in range(40):
        key = rng.choice([0, 1, 2, 3, 9])
        value = rng.choice([encode_message([key, j / 2], RATING), encode_message([key, j / 2], RATING), None, b""])
        rating_rows.append((j, long_key(key), rng.randint(0, 200), value))
    return movie_rows, rating_rows


def _arrival_batches(movie_rows, rating_rows, cuts):
    """Cut both logs into batches by processing order: effective time, movies first."""
    by_key = {}
    for off, key, sec, value in sorted(movie_rows, key=lambda r: r[0]):
        eff = max(sec, by_key.get(key, -1))
        by_key[key] = eff
    effs = {}
    running = {}
    for off, key, sec, value in sorted(movie_rows, key=lambda r: r[0]):
        running[key] = max(sec, running.get(key, -1))
        effs[off] = running[key]
    events = [(effs[r[0]], 0, r[0], "m", r) for r in movie_rows] + [(r[2], 1, r[0], "r", r) for r in rating_rows]
    events.sort(key=lambda e: e[:3])
    bounds = [0, *sorted(cuts), len(events)]
    batches = []
    for lo, hi in zip(bounds, bounds[1:]):
        part = events[lo:hi]
        batches.append(([e[4] for e in part if e[3] == "m"], [e[4] for e in part if e[3] == "r"]))
    return batches


def test_live_join_equals_replay_when_arrival_follows_time(spark, tmp_path):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    counter = iter(range(10**6))

    @settings(max_examples=4, deadline=None, derandomize=True)
    @given(st.integers(0, 10**6), st.lists(st.integers(0, 60), min_size=1, max_size=3))
    def check(seed, cuts):
        movie_rows, rating_rows = _random_logs(seed)
        run = tmp_path / f"run{next(counter)}"
        logs = f"{run}/logs"
        for movies_part, ratings_part in _arrival_batches(movie_rows, rating_rows, cuts):
            envelope(spark, "movies", movies_part).coalesce(1).write.mode("append").parquet(f"{logs}/movie_log.parquet")
            envelope(spark, "ratings", ratings_part).coalesce(1).write.mode("append").parquet(f"{logs}/rating_log.parquet")
        live = streams.enrich_ratings_stream_into(spark, logs, f"{run}/out", trigger=ONCE, max_files=1, typed=True)
        replay = accepted(point_in_time_ratings(envelope(spark, "movies", movie_rows), envelope(spark, "ratings", rating_rows)))
        cols = ["rating_offset", "id", "title", "release_year", "rating", "version_offset"]
        assert sorted(tuple(r) for r in live.select(*cols).collect()) == sorted(
            tuple(r) for r in replay.select(*cols).collect()
        )

    check()


def test_stream_static_snapshot_join_equals_batch(spark, scratch, odd):
    from logtables.plans import enrichment

    got = streams.snapshot_rating_join_stream_into(spark, odd, f"{scratch}/run")
    expected = enrichment.snapshot_rating_join(spark, odd)
    assert got.count() == expected.count()
    assert got.subtract(expected).count() == 0


def test_windowed_streams_equal_batch(spark, odd):
    from logtables.plans import ratings

    words = streams.word_count_windowed(spark, odd)
    batch_words = text.hourly_word_counts(spark, odd)
    assert words.count() == batch_words.count() and words.subtract(batch_words).count() == 0
    totals = {r.word: r.n for r in words.groupBy("word").agg(F.sum("count").alias("n")).collect()}
    assert totals == {r.word: r["count"] for r in text.word_count_batch(spark, odd).collect()}

    stream_windows = {(r.movie_key, r.window_start): (r.ratings, r.mean_rating)
                      for r in streams.rating_counts_windowed_stream(spark, odd).collect()}
    batch_windows = {(r.movie_key, r.window_start): (r.ratings, r.mean_rating)
                     for r in ratings.rating_counts_windowed(spark, odd).collect()}
    assert stream_windows.keys() == batch_windows.keys()
    for k, (n, mean) in batch_windows.items():
        assert stream_windows[k][0] == n
        assert (mean is None and stream_windows[k][1] is None) or abs(stream_windows[k][1] - mean) < 1e-9


def test_seeded_live_join_sees_the_stored_table(spark, scratch, odd):
    """With the state seeded from the stored movie table and no movie records streaming,
    each rating meets the table's final row: the snapshot join."""
    from logtables.streaming.enrichment import current_versions

    logs = f"{scratch}/logs"
    movies = read_log(spark, table_path(odd, "movie_log"))
    movies.limit(0).write.parquet(f"{logs}/movie_log.parquet")
    streams.start_rating_enrichment(
        read_log_stream(spark, f"{logs}/movie_log.parquet"), read_log_stream(spark, table_path(odd, "rating_log")),
        f"{scratch}/run", ONCE, typed=True, seed=current_versions(movies),
    ).awaitTermination()
    got = streams.enriched_ratings(spark, f"{scratch}/run", typed=True).select("rating_partition", "rating_offset", "version_offset")
    from logtables.plans import enrichment

    expected = enrichment.snapshot_rating_join(spark, odd).select("rating_partition", "rating_offset", "version_offset")
    assert got.count() == expected.count() and got.subtract(expected).count() == 0


def test_live_join_in_slices_equals_replay_after_a_crash(spark, scratch):
    """State is carried over three weekly slices, and the last micro-batch runs twice."""
    week = 7 * 24 * 3600
    movie_rows, rating_rows = _random_logs(5)
    spread = [[(o, k, sec * week // 80, v) for o, k, sec, v in rows] for rows in (movie_rows, rating_rows)]
    movies, ratings = envelope(spark, "movies", spread[0]), envelope(spark, "ratings", spread[1])
    movies.write.parquet(f"{scratch}/movie_log.parquet")
    ratings.write.parquet(f"{scratch}/rating_log.parquet")
    effective = streams.changelog_versions(movies).withColumn("slice", streams._week("valid_from"))
    root = f"{scratch}/run"
    logs = {"movie_log": effective, "rating_log": ratings.withColumn("slice", streams._week("timestamp"))}
    assert logs["rating_log"].select("slice").distinct().count() >= 3
    columns = ["rating_offset", "version_offset", "title", "rating"]
    expected = sorted(map(tuple, accepted(point_in_time_ratings(movies, ratings)).select(*columns).collect()))
    got = streams.replay_into_stream(spark, logs, root, typed=True)
    assert sorted(map(tuple, got.select(*columns).collect())) == expected
    _undo_last_commit(f"{root}/run/checkpoint")
    arrivals = read_arrivals(spark, f"{root}/arrived")
    sides = [arrivals.where(F.col("log") == name) for name in logs]
    streams.start_rating_enrichment(*sides, f"{root}/run", ONCE, typed=True).awaitTermination()
    again = streams.enriched_ratings(spark, f"{root}/run", typed=True)
    assert sorted(map(tuple, again.select(*columns).collect())) == expected


def test_a_restart_repeats_only_an_unfinished_micro_batch(spark, scratch, monkeypatch):
    """The first run fails after its matches are written, the second stops just before its commit."""
    from logtables.streaming import enrichment as live

    logs = [envelope(spark, name, rows) for name, rows in zip(("movies", "ratings"), _random_logs(3))]
    for log, name in zip(logs, ("movie_log", "rating_log")):
        log.write.parquet(f"{scratch}/{name}.parquet")
    root, columns, matched = f"{scratch}/run", ["rating_offset", "version_offset", "title", "rating"], []
    match, write = live.match_batch, streams._write_enriched
    monkeypatch.setattr(live, "match_batch", lambda *args: matched.append(1) or match(*args))

    def write_and_fail(*args):
        write(*args)
        raise OSError("made up for the test")

    monkeypatch.setattr(streams, "_write_enriched", write_and_fail)
    with pytest.raises(StreamingQueryException):
        streams.enrich_ratings_stream_into(spark, scratch, root, ONCE, typed=True)
    monkeypatch.setattr(streams, "_write_enriched", write)
    expected = sorted(map(tuple, accepted(point_in_time_ratings(*logs)).select(*columns).collect()))
    for _ in range(2):
        got = streams.enrich_ratings_stream_into(spark, scratch, root, ONCE, typed=True)
        assert len(matched) == 2 and sorted(map(tuple, got.select(*columns).collect())) == expected
        _undo_last_commit(f"{root}/checkpoint")


def test_late_rating_meets_the_table_as_it_stands_on_arrival(spark, scratch):
    from logtables.functions.protobuf import MOVIE, RATING, encode_message
    from tests.helpers import long_key

    day = 24 * 3600
    old, new = [encode_message([1, title, 2000], MOVIE) for title in ("old", "new")]
    score = encode_message([1, 5.0], RATING)
    envelope(spark, "movies", [(0, long_key(1), 10, old), (1, long_key(1), day + 10, new)]).write.parquet(f"{scratch}/movie_log.parquet")
    times = [5, 20, 2 * day, 30]  # the last one is late: it arrives after a record of the third day
    rows = [(offset, long_key(1), sec, score) for offset, sec in enumerate(times)]
    envelope(spark, "ratings", rows).write.parquet(f"{scratch}/rating_log.parquet")
    got = streams.live_rating_join_by_arrival(spark, scratch).collect()
    assert {r.rating_offset: r.title for r in got} == {1: "old", 2: "new", 3: "new"}


def test_records_keep_their_places_when_their_arrival_days_are_found(spark, scratch, monkeypatch):
    """Late and repeated records, in blocks of a few offsets. No record moves to another task."""
    import random

    from logtables.streaming import arrivals

    rng, day = random.Random(7), 24 * 3600
    rows = [(offset, b"k", max(0, offset * day // 9 + rng.randint(-3 * day, day)), b"v") for offset in range(0, 90, 3)]
    envelope(spark, "t", rows + rows[5:12]).repartition(3).write.parquet(f"{scratch}/log")
    monkeypatch.setattr(arrivals, "OFFSET_BLOCK", 8)
    log = read_log(spark, f"{scratch}/log")
    got = arrivals.by_arrival_day(log)
    expected, latest = {}, 0
    for offset, date in log.select("offset", F.expr("unix_micros(timestamp) DIV 86400000000")).orderBy("offset").collect():
        expected[offset] = latest = max(latest, date)
    found = got.select("offset", F.unix_date("slice")).collect()
    assert len(found) == len(rows) + 7 and {tuple(r) for r in found} == set(expected.items())
    assert got.rdd.getNumPartitions() == log.rdd.getNumPartitions()


def test_only_the_keys_asked_for_are_merged(spark, scratch):
    stored = StoredChanges(spark, scratch, spark.range(0).selectExpr("id", "id AS n").schema, ["id"])
    for batch, ids in enumerate([(0, 4), (2, 6), (5, 9)]):
        stored.write(spark.range(*ids).selectExpr("id", f"{batch} AS n"), batch)
    asked = spark.range(4, 9)
    assert {tuple(r) for r in stored.rows(of=asked).select("id", "n").collect()} == {(4, 1), (5, 2), (6, 2), (7, 2), (8, 2)}
    assert {tuple(r) for r in stored.rows(before=2, of=asked).select("id", "n").collect()} == {(4, 1), (5, 1)}


def test_word_count_runs_until_stopped_and_goes_on_later(spark, scratch):
    lines = ["hello kafka streams", "all streams lead to join kafka summit"]
    folder = f"{scratch}/lines"
    for n, line in enumerate(lines):
        envelope(spark, "lines", [(n, None, n, line.encode())]).coalesce(1).write.mode("append").parquet(folder)
        query = streams.start_word_count(read_log_stream(spark, folder), f"{scratch}/run")
        assert query.isActive
        query.processAllAvailable()
        query.stop()
    counts = streams.published_word_counts(read_log_stream(spark, folder), f"{scratch}/run").rows()
    assert {r.word: r["count"] for r in counts.collect()} == {
        "hello": 1, "kafka": 2, "streams": 2, "all": 1, "lead": 1, "to": 1, "join": 1, "summit": 1,
    }


def test_ratings_of_a_hot_key_are_spread_over_sub_keys(spark):
    """One movie has most ratings. No window holds more than the set number of them, and nothing changes."""
    from logtables.streaming.enrichment import STATE_SCHEMA, match_batch

    movie_rows, rating_rows = _random_logs(11)
    hot = rating_rows[0][1]
    more = [(100 + n, hot, n % 200, rating_rows[0][3] or b"") for n in range(400)]
    movies, ratings = envelope(spark, "movies", movie_rows), envelope(spark, "ratings", rating_rows + more)
    ratings = ratings.unionByName(ratings.limit(50)).where("value IS NOT NULL")  # replayed copies
    known = spark.createDataFrame([], STATE_SCHEMA)
    plain = match_batch(known, movies, ratings)
    spread = match_batch(known, movies, ratings, key_rows=40)
    assert plain.count() > 300 and sorted(map(repr, plain.collect())) == sorted(map(repr, spread.collect()))
    expected = accepted(point_in_time_ratings(movies, ratings)).select("rating_offset", "version_offset")
    decoded = streams.en.typed_rows(streams.en.decode_pairs(spread)).where("error IS NULL").select("rating_offset", "version_offset")
    assert sorted(map(tuple, decoded.collect())) == sorted(map(tuple, expected.collect()))


def test_changes_are_folded_and_survive_a_crash_while_folding(spark, scratch):
    def table(fold_after=3):
        return StoredChanges(spark, scratch, spark.range(0).selectExpr("id", "id AS n").schema, ["id"], fold_after)

    def rows(stored, before=None):
        return {r.id: r.n for r in stored.rows(before).collect()}

    stored, expected = table(), {}
    for batch in range(12):
        for _ in range(2 if batch in (5, 6) else 1):  # these run twice, as after a crash before their commit
            stored.write(spark.range(batch, batch + 3).selectExpr("id", f"{batch} AS n"), batch)
        expected |= dict.fromkeys(range(batch, batch + 3), batch)
        assert rows(stored) == expected
        assert len(stored._parts(None)[1]) <= 3
        if batch == 7:  # a base that a crash cut short, made for the test: data but no mark of success
            spark.range(1).selectExpr("id", "99 AS n").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
                f"{scratch}/base/batch_id=7"
            )
            stored = table()
            assert rows(stored) == expected
    assert len(names_in(spark, f"{scratch}/changes")) < 12
    assert rows(stored, before=11) == {k: min(v, 10) for k, v in expected.items() if k < 13}


def test_a_table_without_changes_costs_no_tasks(spark, scratch):
    schema = spark.range(0).selectExpr("id", "'a' AS name").schema
    rows = StoredChanges(spark, scratch, schema, ["id"]).rows()
    assert rows.columns == ["id", "name"] and rows.count() == 0
    assert "LogicalRDD" not in rows._jdf.queryExecution().optimizedPlan().toString()


def test_copies_of_any_age_are_known_by_their_offsets(spark):
    from logtables.operators.offsets import merged_offsets, seen_offsets, unseen_records

    offsets = [0, 1, 2, 32_767, 32_768, 32_769, 100_000, 2**40]
    log = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in offsets], "topic string, partition int, offset bigint")
    parts = [log.where("offset < 32768"), log.where("offset >= 32768 AND partition = 0")]
    known = merged_offsets(seen_offsets(parts[0]).unionByName(seen_offsets(parts[1])))
    assert {tuple(r)[1:] for r in unseen_records(log, known).collect()} == {(1, o) for o in offsets if o >= 32_768}
    dense = seen_offsets(spark.range(100_000).selectExpr("'t' AS topic", "0 AS partition", "id AS offset"))
    assert dense.count() == 5  # blocks, not records


def test_a_larger_micro_batch_is_freed_of_copies_by_more_tasks(spark, scratch, monkeypatch):
    log = envelope(spark, "t", [(n, b"k", n, b"value") for n in range(2000)])
    log.union(log.where("offset % 3 = 0")).write.parquet(f"{scratch}/log")
    monkeypatch.setattr(source, "BYTES_A_TASK", 500)
    records = new_records(read_log(spark, f"{scratch}/log"), spark.createDataFrame([], SEEN_SCHEMA))
    assert records.rdd.getNumPartitions() > 20
    assert sorted(r.offset for r in records.collect()) == list(range(2000))


def test_a_larger_micro_batch_is_matched_by_more_tasks(spark, scratch, monkeypatch):
    from logtables.streaming import enrichment as live

    logs = [envelope(spark, name, rows) for name, rows in zip(("movies", "ratings"), _random_logs(3))]
    for log, name in zip(logs, ("movie_log", "rating_log")):
        log.write.parquet(f"{scratch}/{name}.parquet")
    tasks = []
    match = live.match_batch

    def counted(*args):
        matched = match(*args)
        tasks.append(matched.rdd.getNumPartitions())
        return matched

    monkeypatch.setattr(live, "match_batch", counted)
    monkeypatch.setattr(source, "BYTES_A_TASK", 500)
    got = streams.enrich_ratings_stream_into(spark, scratch, f"{scratch}/run", ONCE, typed=True)
    assert min(tasks) > 20
    columns = ["rating_offset", "version_offset"]
    expected = accepted(point_in_time_ratings(*logs)).select(*columns)
    assert sorted(map(tuple, got.select(*columns).collect())) == sorted(map(tuple, expected.collect()))


def test_both_streams_go_on_after_a_stop(spark, scratch, small):
    """The streams are stopped after two of the portions, and again started to take the rest."""
    from logtables.plans import enrichment

    logs = streams.by_processing_week(spark, small)
    logs["text_log"] = read_log(spark, table_path(small, "text_log")).withColumn("slice", streams._week("timestamp"))
    hold_back(logs, f"{scratch}/arrived")
    first = streams.feed_both_streams(spark, scratch, portions=2)
    assert 0 < first.count()
    _undo_last_commit(f"{scratch}/rated/checkpoint")
    _undo_last_commit(f"{scratch}/counted/checkpoint")
    rows = streams.feed_both_streams(spark, scratch)
    rated = rows.where("topic = 'rated-movies'").select("key", "value")
    expected = enrichment.enrich_ratings_replay(spark, small).select("key", "value")
    assert rated.exceptAll(expected).count() == 0 and expected.exceptAll(rated).count() == 0
    counts = rows.where("topic != 'rated-movies'").select("key", "value")
    totals = text.word_count_changelog_log(spark, small)
    assert counts.exceptAll(totals).count() == 0 and totals.exceptAll(counts).count() == 0
