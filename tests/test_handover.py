"""Tests for exporting a store's labelling state as a bundle or as draft rules."""

import json
from copy import copy
from unittest.mock import patch

import pytest

from logmill.operators.labelling import LABELLED_COLUMNS
from logmill.plans import bundle, rule_drafts
from logmill.plans.correction import correct_label_history
from logmill.runtime import files
from logmill.sources import tables
from logmill.sources.stage_files import read_csv
from logmill.sources.store import Store
from logmill.sources.tables import read_table
from tests.brute_force.labels import Labeller
from tests.brute_force.tables import load
from tests.support import make_df, make_rules_df, values


@pytest.fixture
def seeded(spark, tmp_path, odd_dir):
    return Store(spark, tmp_path / "store", base=odd_dir)


def test_incomplete_or_corrupt_bundle_is_rejected(spark, tmp_path):
    store = Store(spark, tmp_path / "store")
    bundle_dir = tmp_path / "bundle"
    with patch.object(files, "rename_to_new", side_effect=OSError), pytest.raises(
        OSError
    ):
        bundle.export_bundle(store, str(bundle_dir))
    assert not list(bundle_dir.glob("[!.]*"))
    with pytest.raises(FileNotFoundError, match="bundle.json"):
        bundle.load_bundle(str(bundle_dir), store)

    bundle.export_bundle(store, str(bundle_dir))
    # Simulate corruption with truncated JSON.
    (bundle_dir / "cluster_label_map.json").write_text('{"1": "cut')
    with pytest.raises(ValueError, match="cluster_label_map.json is damaged"):
        bundle.load_bundle(str(bundle_dir), store)
    assert not store.versions()


def test_drafts_are_appended_after_active_rules_and_conflicts_are_reported(
    spark, tmp_path
):
    memory = [
        ("<IP> Link down <NUM>", " net "),
        ("link DOWN", "net"),
        ("down <HEX> left", "any"),
    ]
    memory += [
        ("fan <NUM>", "air"),
        ("<NUM> fan", "heat"),
        ("<NUM>", "bare"),
        ("idle", "unknown"),
    ]
    store = Store(spark, tmp_path / "store")
    memory_df = make_df(spark, memory, tables.TEMPLATE_MEMORY.schema)
    rules_df = make_rules_df(spark, ("test", "drill"))
    store.commit(
        snapshot={tables.TEMPLATE_MEMORY: memory_df, tables.LABEL_RULES: rules_df}
    )
    lines_df = make_df(
        spark, [("link DOWN",), ("a link down",), ("test: link down",)], "raw string"
    )

    drafts_df = rule_drafts.draft_rules(lines_df, store, str(tmp_path / "out"))
    expected = [("down", 2, "any", 3, 0, 0), ("link down", 1, "net", 3, 2, 1)]
    assert (
        values(drafts_df, *drafts_df.columns) == expected and len(store.versions()) == 1
    )
    exported_rules = json.loads((tmp_path / "out" / "label_rules.json").read_bytes())
    assert [rule["set"]["final_label"] for rule in exported_rules] == [
        "drill",
        "net",
        "any",
    ]
    conflicts_df = read_csv(
        spark, str(tmp_path / "out" / "conflicts"), "needle string, entries long"
    )
    assert conflicts_df.collect() == [("fan", 2)]
