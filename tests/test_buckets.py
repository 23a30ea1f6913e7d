"""Stored tables in buckets: what an update rewrites, and what a crash leaves."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from logtables.operators.changelog import merge_changelog_batch
from logtables.sources.buckets import BucketedTable
from logtables.sources.envelope import ENVELOPE
from tests.helpers import rows_of

SCHEMA = StructType([ENVELOPE[name] for name in ("key", "value", "partition", "offset", "timestamp")])


@pytest.fixture()
def batches(spark):
    rows = [(str(n).encode(), b"first", 0, n, None) for n in range(40)]
    return [spark.createDataFrame(part, SCHEMA) for part in (rows, [(b"7", None, 0, 50, None)], [])]


def test_one_changed_key_rewrites_one_bucket(spark, scratch, batches):
    table = BucketedTable(spark, scratch, SCHEMA, "key", buckets=8)
    assert table.rows().count() == 0
    assert len(table.update(batches[0], merge_changelog_batch)) == 8
    before = table.folders()
    touched = table.update(batches[1], merge_changelog_batch)
    after = table.folders()
    assert len(touched) == 1 and {b for b in after if after[b] != before[b]} == set(touched)
    rows = rows_of(table.rows())
    assert len(rows) == 40 and [r[3] for r in rows if r[1] is None] == [50]
    for batch in (*batches, *batches):  # each again, twice
        table.update(batch, merge_changelog_batch)
        assert rows_of(table.rows()) == rows
    assert rows_of(BucketedTable(spark, scratch, SCHEMA, "key", buckets=8).rows()) == rows


def test_an_update_that_a_crash_cut_off_is_passed_over(spark, scratch, batches):
    table = BucketedTable(spark, scratch, SCHEMA, "key", buckets=2)
    table.update(batches[0], merge_changelog_batch)
    rows = rows_of(table.rows())
    table.update(batches[1], merge_changelog_batch)
    os.remove(Path(scratch, "version=1", "_SUCCESS"))  # as if the write had not finished
    again = BucketedTable(spark, scratch, SCHEMA, "key", buckets=2)
    assert rows_of(again.rows()) == rows
    again.update(batches[1], merge_changelog_batch)
    assert len([r for r in rows_of(again.rows()) if r[1] is None]) == 1
