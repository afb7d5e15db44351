"""Tests that store commits are atomic and earlier versions remain readable."""

import pyarrow.parquet as pq
import pytest

from logmill.runtime import files
from logmill.sources import store as stores
from logmill.sources.store import Store
from logmill.sources.tables import Table
from tests.support import make_arrow_table, make_df, values

SIZES_TABLE = Table("sizes", "name string, size long", ("name",))


@pytest.fixture
def store(spark, tmp_path):
    pq.write_table(
        make_arrow_table([("a", 1), ("b", 2)], SIZES_TABLE.schema),
        SIZES_TABLE.path(tmp_path),
    )
    return Store(spark, tmp_path / "store", base=str(tmp_path))


def make_sizes_batch(store, *rows):
    return {SIZES_TABLE: make_df(store.spark, rows, SIZES_TABLE.schema)}


def read_sizes(store, as_of=None):
    reopened_store = Store(store.spark, store.root, store.base)
    return values(reopened_store.read(SIZES_TABLE, as_of), "name", "size")


def test_commits_are_applied_on_top_of_base_table(store):
    store.commit(append=make_sizes_batch(store, ("c", 3)))
    store.commit(upsert=make_sizes_batch(store, ("a", 10), ("d", 4)))
    store.commit(snapshot=make_sizes_batch(store, ("z", 0)))
    assert read_sizes(store, 0) == [("a", 1), ("b", 2)]
    assert read_sizes(store, 1) == [("a", 1), ("b", 2), ("c", 3)]
    assert read_sizes(store, 2) == [("a", 10), ("b", 2), ("c", 3), ("d", 4)]
    assert read_sizes(store) == [("z", 0)]


def test_missing_table_reads_as_empty(spark, tmp_path):
    store = Store(spark, tmp_path / "store", base=str(tmp_path))
    assert not store.holds(SIZES_TABLE)
    assert read_sizes(store) == []


def test_unpublished_version_is_not_visible(store):
    store.write(store.begin("lost"), append=make_sizes_batch(store, ("lost", 0)))
    store.commit("kept", append=make_sizes_batch(store, ("c", 3)))
    assert read_sizes(store) == [("a", 1), ("b", 2), ("c", 3)]
    assert store.tagged("kept") and not store.tagged("lost")


def test_concurrent_writer_cannot_overwrite_version(store):
    stale_version = store.begin()
    store.commit(append=make_sizes_batch(store, ("c", 3)))
    with pytest.raises(FileExistsError):
        store.publish(stale_version)


def test_compaction_preserves_rows_and_version_history(store):
    for size in (5, 6):
        store.commit(upsert=make_sizes_batch(store, ("a", size)))
    store.compact(SIZES_TABLE, max_layers=2)
    assert (
        len({path.rpartition("/")[0] for path in store.read(SIZES_TABLE).inputFiles()})
        == 1
    )
    assert read_sizes(store) == [("a", 6), ("b", 2)]
    assert read_sizes(store, 1) == [("a", 5), ("b", 2)]


def test_store_with_many_versions_reads_manifests_in_bulk(store, monkeypatch):
    monkeypatch.setattr(stores, "_FEW_MANIFESTS", 10)
    for i in range(32):
        store.commit(notes={"latest": str(i)})
    calls, read_text = [], files.read_text
    monkeypatch.setattr(
        files, "read_text", lambda *args: calls.append(args) or read_text(*args)
    )
    reopened_store = Store(store.spark, store.root)
    assert reopened_store.note("latest") == "31" and not calls
    assert reopened_store.versions() == store.versions()


def test_writes_one_file_per_partition_regardless_of_task_count(spark, store, tmp_path):
    table = Table("numbers", "id long", ("id",), partition_width=100)
    store.commit(append={table: spark.range(500).repartition(8)})
    assert len(list(tmp_path.glob("store/data/numbers/*/key_range=*/*.parquet"))) == 5
    assert values(store.read(table), "id") == list(range(500))
