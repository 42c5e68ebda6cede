"""Tests for scratch paths and temporary table cleanup."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from trendmill.session import new_scratch_path, temporary_tables, written


def mock_cluster_session(conf):
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = new_scratch_path(session, "job")
    second_path = new_scratch_path(session, "job")
    assert first_path.startswith("hdfs:///shared/job-") and first_path != second_path


def test_cluster_session_does_not_fall_back_to_local_directory():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session({}), "job")


def test_cleanup_removes_only_tables_written_inside_context(spark):
    before_df = written(spark.range(1))
    with temporary_tables(spark):
        file_uri, *_ = written(spark.range(2)).inputFiles()
    after_df = written(spark.range(3))
    assert not Path(urlparse(file_uri).path).parent.exists()
    assert (before_df.count(), after_df.count()) == (1, 3)
