"""Test that relabelling detects changed lines without joining every unchanged line."""

from dataclasses import replace

import pytest

from logmill.operators.labelling import relabel_batches
from logmill.plans.labelling import load_knowledge
from logmill.runtime import sizes
from logmill.sources.store import Store
from tests.support import make_df, values


@pytest.mark.parametrize(
    ("words", "most_kept"), [(1, 10_000), (sizes.BROADCAST_ROWS, 110)]
)
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, words, most_kept):
    monkeypatch.setattr(sizes, "BROADCAST_ROWS", words)
    df = spark.range(10_000).selectExpr("nullif(id, 0) AS id")
    matched_ids = values(
        sizes.bloom_filter_by_keys(df, df.filter("nvl(id, 0) < 100"), ["id"]), "id"
    )
    assert set(matched_ids) >= {None, *range(1, 100)}
    assert len(matched_ids) <= most_kept


def test_identical_lines_change_only_when_stored_label_differs(spark, tmp_path):
    knowledge = load_knowledge(Store(spark, tmp_path))
    memory_df = make_df(
        spark, [("full", "disk")], "model_template string, label string"
    )
    knowledge = replace(
        knowledge, memory=replace(knowledge.memory, templates=memory_df)
    )
    labels = [(1, "disk"), (2, "net"), (2, "net"), (3, None)]
    stored_df = make_df(
        spark,
        [(1, n, "both", "full", "full", 1, "full", (label,)) for n, label in labels],
        "job long, n long, job_mode string, raw string, model_template string, cluster_id long, "
        "cluster_template string, old struct<final_label: string>",
    )
    changed_df = relabel_batches(
        stored_df, ["job", "n"], knowledge, "old"
    ).changed_lines("old")
    assert "LeftSemi" in changed_df._jdf.queryExecution().executedPlan().toString()
    assert values(changed_df, "n", "final_label") == [
        (2, "disk"),
        (2, "disk"),
        (3, "disk"),
    ]
