"""Tests for executor-side directory reads against Spark's built-in binaryFile reader."""

import pytest

from tests.support import collect_sorted_tuples
from trendmill.sources import whole_files
from trendmill.sources.response_files import read_response_files
from trendmill.sources.whole_files import read_whole_files


def test_matches_binary_file_reader_without_listing_files_on_driver(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(whole_files, "_BATCH_BYTES", 10)
    input_dir = tmp_path / "月 100% #1"
    paths = [
        "top",
        "a/b/c/deep.gz",
        "a/_hidden",
        "a/.hidden",
        "_skipped/x",
        "a/x._COPYING_",
    ]
    for path in [*paths, *(f"m {i % 3}/{i}%41" for i in range(30))]:
        (input_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / path).write_text(path)
    (input_dir / "empty").touch()
    (input_dir / "bare").mkdir()
    expected_df = spark.read.format("binaryFile").load(
        str(input_dir), recursiveFileLookup=True
    )
    assert collect_sorted_tuples(
        read_whole_files(spark, str(input_dir))
    ) == collect_sorted_tuples(expected_df)
    driver_listed_files = read_response_files(spark, str(input_dir)).inputFiles()
    assert set(driver_listed_files).isdisjoint(expected_df.inputFiles())


def test_reads_globs_and_empty_directories_and_raises_on_missing_path(spark, tmp_path):
    assert read_whole_files(spark, str(tmp_path)).isEmpty()
    (tmp_path / "one.json").write_text("1")
    assert collect_sorted_tuples(
        read_whole_files(spark, f"{tmp_path}/*.json"), "content"
    ) == [(b"1",)]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_whole_files(spark, str(tmp_path / "missing"))
