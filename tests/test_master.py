"""Tests for the master table, ledger and maintenance jobs across replays and interruptions."""

import logging
import re
from datetime import datetime

import pytest

from logmill.operators.rules import RuleSet
from logmill.plans import upkeep
from logmill.plans.labelling import label_batch
from logmill.queries.inputs import UPLOAD_KEY, upload_lines
from logmill.sources import tables
from logmill.sources.stage_files import read_csv
from logmill.sources.store import Store
from logmill.sources.tables import read_table
from tests.support import make_df, make_rules_df, values


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def seeded(spark, tmp_path, odd_dir):
    return Store(spark, tmp_path / "store", base=odd_dir)


def make_upload(spark, *texts):
    """Return uploads and lines DataFrames with one single-line upload per text."""
    uploads = [
        (n, f"job {n}", None, None, datetime(2024, 4, 1)) for n in range(len(texts))
    ]
    lines_df = make_df(
        spark,
        [(n, 1, text) for n, text in enumerate(texts)],
        tables.UPLOAD_LINES.schema,
    )
    return make_df(spark, uploads, tables.UPLOADS.schema), lines_df


def test_labelling_and_memory_import_are_idempotent(spark, seeded, odd_dir, caplog):
    config_files_df = read_table(spark, odd_dir, tables.CONFIG_FILES)
    for _ in range(2):
        label_batch(upload_lines(spark, odd_dir), UPLOAD_KEY, seeded, "rules")
        upkeep.import_label_memory(config_files_df.filter("kind != 'cluster'"), seeded)
    written_tables = [set(version.tables) for version in seeded.versions()]
    assert written_tables == [
        {"label_metadata"},
        {"label_metadata", "template_memory", "skipped_files"},
    ]
    assert values(seeded.read(upkeep.SKIPPED_FILES), "file_name") == ["b/m.json"]
    assert "skipping b/m.json" in caplog.text


def test_relabelling_writes_only_changes_and_preserves_history(spark, store):
    lines_df = make_df(
        spark, [(1, 1, "a"), (1, 2, "b"), (1, 3, "c")], tables.UPLOAD_LINES.schema
    )
    upkeep.store_ruled_lines(
        lines_df, RuleSet(make_rules_df(spark, ("a", "x"), ("b", "y"))), store
    )
    new_rules = RuleSet(make_rules_df(spark, ("c", "z"), ("a", "x")))
    changes = values(
        upkeep.relabel(new_rules, store), "line_no", "old_label", "final_label"
    )
    assert changes == [(2, "y", "unknown"), (3, "unknown", "z")]
    assert upkeep.relabel(new_rules, store).isEmpty()
    assert values(store.read(upkeep.RULED_LINES), "final_label") == [
        "unknown",
        "x",
        "z",
    ]
    assert values(store.read(upkeep.RULED_LINES, as_of=1), "final_label") == [
        "unknown",
        "x",
        "y",
    ]


def test_template_memory_is_bootstrapped_once_in_file_order(store, tmp_path, caplog):
    examples_path = tmp_path / "examples.csv"
    examples_path.write_text("raw,label\nx 100,a\n")
    assert upkeep.bootstrap_template_memory(str(examples_path), store).isEmpty()
    assert not store.versions()

    for labels in ("abba", "cccc"):
        records = (f"{label},x {100 + n}" for n, label in enumerate(labels))
        examples_path.write_text("\n".join(["final_label,raw", *records]))
        with caplog.at_level(logging.INFO, "logmill"):
            memory_df = upkeep.bootstrap_template_memory(str(examples_path), store)
        assert values(memory_df, "model_template", "label", "conflicts") == [
            ("x <NUM>", "a", 2)
        ]
    assert "1 templates, 2 conflicts" in caplog.text
