"""Where jobs keep their files, and how one-file logs are read as streams."""

from __future__ import annotations

from logtables.session import new_work_dir, work_root
from logtables.sources.envelope import ENVELOPE_COLUMNS, read_log_stream, table_path


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")


def test_a_one_file_log_reads_as_a_stream(spark, small):
    stream = read_log_stream(spark, table_path(small, "movie_log"))
    assert stream.isStreaming and stream.columns == ENVELOPE_COLUMNS
