"""Tests that per-file log exports stay ordered without a sort, which could spill every row."""

import csv
import gzip

import pytest
from logmill.sources import stage_files
from tests.support import make_df, settings


def read_numbers_by_part(directory, column):
    texts = (
        gzip.decompress(part.read_bytes()).decode()
        for part in sorted(directory.iterdir())
    )
    return [
        [int(row[column]) for row in csv.DictReader(text.splitlines())]
        for text in texts
    ]


@pytest.mark.parametrize("batch_rows", ["1", "2", "100"])
def test_starts_new_file_when_group_reappears_or_sort_key_decreases(
    spark, tmp_path, batch_rows
):
    rows = [("a", 5), ("a", 6), ("b", 1), ("a", 7), ("a", 9), ("a", 1), ("a", 2)]
    df = make_df(spark, rows, "job string, n long").coalesce(1)
    out_dir = tmp_path / "out"
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        stage_files.write_pregrouped_csv(
            df, str(out_dir), "job", "n", compress=True, ascending=True
        )
    assert read_numbers_by_part(out_dir / "name=a", "n") == [[5, 6], [7, 9], [1, 2]]
    assert read_numbers_by_part(out_dir / "name=b", "n") == [[1]]
