"""Physical plans: what runs where, and which operators the optimizer chose."""

from __future__ import annotations

from pyspark.sql import functions as F

from logtables.operators.asof import point_in_time_join
from logtables.operators.changelog import changelog_versions
from logtables.operators.enrichment import rating_events
from logtables.plans import movies, text
from logtables.sources.envelope import read_log, table_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_runs_without_python(spark, small):
    df = text.word_count_batch(spark, small)
    plan = _plan(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # Partial aggregation before the shuffle on the word, and no tokenizing in the scan.
    assert plan.count("partial_count") == 1
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "regexp" not in scan and "lower" not in scan


def test_point_in_time_join_is_an_equi_join_on_the_key(spark, small):
    movies_log = read_log(spark, table_path(small, "movie_log"))
    ratings_log = read_log(spark, table_path(small, "rating_log"))
    joined = point_in_time_join(rating_events(ratings_log), changelog_versions(movies_log))
    plan = _plan(joined)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan
    # The join key is the record key and the day.
    join = [line for line in plan.splitlines() if "HashJoin" in line or "SortMergeJoin" in line][0]
    assert "_eday" in join and "_vday" in join


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(text.word_count_batch(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "key" not in scan.split("[")[1].split("]")[0]
    latest = _plan(movies.latest_movie_table(spark, small).select("key", "offset"))
    assert "topic" not in [line for line in latest.splitlines() if "FileScan" in line][0].split("]")[0]


def test_filters_reach_the_scan(spark, small):
    log = read_log(spark, table_path(small, "rating_log")).where(F.col("partition") == 3)
    plan = _plan(log)
    assert "PushedFilters: [IsNotNull(partition), EqualTo(partition,3)]" in plan
