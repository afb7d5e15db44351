"""Test that corpus stage output is compressed and round-trips unchanged."""

import gzip

import pyarrow.parquet as pq
import pytest
from logmill.runtime.scratch import materialize
from logmill.sources import stage_files
from tests.support import make_df, values


def assert_gzipped(directory, suffix):
    parts = list(directory.glob("**/part-*"))
    assert parts and all(part.name.endswith(f"{suffix}.gz") for part in parts)
    return b"".join(gzip.decompress(part.read_bytes()) for part in parts).decode()


def test_large_gzipped_csv_is_not_split(spark, tmp_path, monkeypatch):
    rows = list(enumerate([None, "", "NULL", ' "é",\n'] * 50))
    schema = "n long, text string"
    stage_files.write_csv(
        make_df(spark, rows, schema).coalesce(1), str(tmp_path / "out"), True
    )
    assert assert_gzipped(tmp_path / "out", ".csv").startswith("n,text\n")
    monkeypatch.setattr(stage_files, "SPLIT_BYTES", 10)
    assert (
        values(stage_files.read_csv(spark, str(tmp_path / "out"), schema), "n", "text")
        == rows
    )


def test_scratch_tables_are_compressed_with_zstandard(spark):
    (part,) = materialize(spark.range(5, numPartitions=1)).inputFiles()
    assert pq.read_metadata(part).row_group(0).column(0).compression == "ZSTD"
