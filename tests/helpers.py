"""Building small envelope logs in tests, and reading tables for brute-force checks."""

from __future__ import annotations

import struct
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from logtables.sources.envelope import ENVELOPE

EPOCH = datetime(2026, 3, 2, tzinfo=timezone.utc)


def long_key(n: int | None) -> bytes | None:
    return None if n is None else struct.pack(">q", n)


def at(seconds: float) -> datetime:
    return EPOCH + timedelta(seconds=seconds)


def envelope(spark: SparkSession, topic: str, rows: list[tuple]) -> DataFrame:
    """Rows of (offset, key bytes, seconds, value bytes) in partition 0 of ``topic``."""
    data = [(key, value, topic, 0, offset, at(sec)) for offset, key, sec, value in rows]
    return spark.createDataFrame(data, ENVELOPE)


def table_rows(path: str) -> list[dict]:
    """A Parquet table's rows as dicts, read without Spark."""
    return pq.read_table(path).to_pylist()


def distinct_records(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def rows_of(df: DataFrame, *cols: str) -> list[tuple]:
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
