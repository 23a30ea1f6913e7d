"""Jobs compared with their DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb
import pytest

from logtables.plans import logs, movies, shared, text

CASES = {
    "latest_movie_table": (movies.latest_movie_table, movies.LATEST_MOVIE_TABLE_SQL),
    "changelog_compaction": (movies.changelog_compaction, movies.CHANGELOG_COMPACTION_SQL),
    "movie_version_history": (movies.movie_version_history, movies.MOVIE_VERSION_HISTORY_SQL),
    "movie_table_as_of": (movies.movie_table_as_of, movies.MOVIE_TABLE_AS_OF_SQL),
    "changelog_between_snapshots": (movies.changelog_between_snapshots, movies.CHANGELOG_BETWEEN_SNAPSHOTS_SQL),
    "movie_lifecycle": (movies.movie_lifecycle, movies.MOVIE_LIFECYCLE_SQL),
    "read_movie_log": (logs.read_movie_log, logs.READ_MOVIE_LOG_SQL),
    "long_key_decode": (logs.long_key_decode, logs.LONG_KEY_DECODE_SQL),
    "replay_duplicate_removal": (logs.replay_duplicate_removal, logs.REPLAY_DUPLICATE_REMOVAL_SQL),
    "producer_retry_duplicates": (logs.producer_retry_duplicates, logs.PRODUCER_RETRY_DUPLICATES_SQL),
    "partition_offset_summary": (logs.partition_offset_summary, logs.PARTITION_OFFSET_SUMMARY_SQL),
    "out_of_order_records": (logs.out_of_order_records, logs.OUT_OF_ORDER_RECORDS_SQL),
    "key_skew_report": (logs.key_skew_report, logs.KEY_SKEW_REPORT_SQL),
    "write_log_roundtrip": (logs.write_log_roundtrip, logs.WRITE_LOG_ROUNDTRIP_SQL),
    "exact_duplicate_lines": (text.exact_duplicate_lines, text.EXACT_DUPLICATE_LINES_SQL),
    "latest_user_state": (shared.latest_user_state, shared.LATEST_USER_STATE_SQL),
    "event_state_asof_join": (shared.event_state_asof_join, shared.EVENT_STATE_ASOF_JOIN_SQL),
}

TABLES = ["movie_log", "rating_log", "text_log", "movie_catalog", "message_fields", "events"]


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


def _duck(base: str, sql: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    return Counter(tuple(_norm(r[names.index(c)]) for c in columns) for r in rows)


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, data_dir, table_set, name):
    job, sql = CASES[name]
    base = os.path.join(data_dir, table_set)
    df = job(spark, base)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    expected = _duck(base, sql, df.columns)
    assert got == expected
