"""Test that partitioned CSV output written directly by tasks matches Spark's built-in writer."""

import gzip
from datetime import datetime

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, SparkRuntimeException

from logmill.runtime import files
from logmill.sources import grouped_files, stage_files
from tests.support import make_df, settings, values

# Synthetic group names and text values.
GROUPS = [None, "", "plain-1.log", "a/b é😀", "#x", "x" * 200]
TEXTS = [None, "", " ", "NULL", ' "é",\n', "a\r\nb\r", "\\", "#", "end \t", "😀\0"]


def read_contents(directory):
    contents = {}
    for part in sorted(directory.glob("*/part-*")):
        decompress = gzip.decompress if part.suffix == ".gz" else bytes
        contents.setdefault((part.parent.name, part.suffix), []).append(
            decompress(part.read_bytes())
        )
    return contents


@pytest.mark.parametrize("compress", [False, True])
def test_direct_write_matches_spark_without_extra_files(
    spark, tmp_path, monkeypatch, compress
):
    timestamp = datetime(2024, 1, 2, 3, 4, 5, 60)
    rows = [
        (group, -n, text, timestamp, n / 3)
        for group in GROUPS
        for n, text in enumerate(TEXTS)
    ]
    df = make_df(
        spark, rows, "job string, n long, text string, at timestamp_ntz, share double"
    )
    monkeypatch.setattr(stage_files, "MAX_ROWS_PER_CSV", 4)
    direct_dir = tmp_path / "a b%20"
    builtin_dir = tmp_path / "usual"
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        stage_files.write_pregrouped_csv(
            df.coalesce(1), str(direct_dir), "job", "n", compress
        )
    assert all(file.name.startswith("part-") for file in direct_dir.glob("*/*"))
    monkeypatch.setattr(files, "on_disk", lambda *_: None)
    stage_files.write_pregrouped_csv(
        df.coalesce(1), str(builtin_dir), "job", "n", compress
    )
    assert len(read_contents(direct_dir)) == len(GROUPS)
    assert read_contents(direct_dir) == read_contents(builtin_dir)


def test_task_retry_does_not_duplicate_rows(spark, tmp_path, monkeypatch):
    original_pieces = grouped_files._pieces

    def fail_first_attempt(*args):
        for index, chunk in enumerate(original_pieces(*args)):
            if index == 3 and not TaskContext.get().attemptNumber():
                raise OSError("the disk went away")
            yield chunk

    monkeypatch.setattr(grouped_files, "_pieces", fail_first_attempt)
    df = spark.range(50, numPartitions=1).selectExpr("id % 5 AS job", "id")
    stage_files.write_pregrouped_csv(
        df, output_dir := str(tmp_path / "out"), "job", "id"
    )
    assert values(stage_files.read_csv(spark, output_dir, "id long"), "id") == list(
        range(50)
    )


def test_write_is_atomic_and_never_overwrites(spark, tmp_path):
    df = spark.range(4, numPartitions=4).selectExpr("id AS job", "id")
    output_dir = tmp_path / "out"
    failing_df = df.filter("assert_true(id < 3) IS NULL")
    with pytest.raises(SparkRuntimeException):
        stage_files.write_partitioned_csv(failing_df, str(output_dir), "job", "id")
    assert not output_dir.exists()
    stage_files.write_partitioned_csv(df.limit(0), str(output_dir), "job", "id")
    with pytest.raises(AnalysisException, match="already exists"):
        stage_files.write_partitioned_csv(df, str(output_dir), "job", "id")
