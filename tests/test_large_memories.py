"""Test that labelling does not broadcast large template tables through the driver."""

import re
from dataclasses import replace

from logmill.operators.labelling import label_batches
from logmill.operators.rules import RuleSet
from logmill.plans.labelling import load_knowledge
from logmill.runtime import sizes
from logmill.sources.store import Store
from tests.support import make_df, make_rules_df, values


def test_large_template_table_uses_sort_merge_join(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizes, "BROADCAST_TEXTS", 1, raising=False)
    rules = RuleSet(make_rules_df(spark, ("sda", "disk")))
    knowledge = replace(load_knowledge(Store(spark, tmp_path)), rules=rules)
    texts = ["disk sda is full", "disk sdb is full", "all well"]
    rows = [(job, 1, "both", text) for job, text in enumerate(texts)]
    lines_df = make_df(spark, rows, "job long, n long, job_mode string, raw string")
    result = label_batches(lines_df, ["job", "n"], knowledge)
    for joined_df in (result.groups, result.lines):
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
        assert set(re.findall(r"(\w+Join) \[[^\]]*model_template", plan)) == {
            "SortMergeJoin"
        }
    labels = values(result.lines, "job", "final_label")
    assert labels == [(0, "disk"), (1, "disk"), (2, "unknown")]


def test_groups_with_saved_template_bypass_join(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizes, "BROADCAST_TEXTS", 0)
    knowledge = load_knowledge(Store(spark, tmp_path))
    memory_df = make_df(
        spark, [("disk sda is full", "disk")], "model_template string, label string"
    )
    knowledge = replace(
        knowledge, memory=replace(knowledge.memory, templates=memory_df)
    )
    texts = ["disk sda is full", "disk sdb is full", "all well"]
    rows = [(job, 1, "both", text) for job, text in enumerate(texts)]
    lines_df = make_df(spark, rows, "job long, n long, job_mode string, raw string")
    groups_df = label_batches(lines_df, ["job", "n"], knowledge).groups
    assert (
        "Filter isnull(by_template"
        in groups_df._jdf.queryExecution().executedPlan().toString()
    )
    assert values(groups_df, "batch", "final_label") == [
        (0, "disk"),
        (1, "disk"),
        (2, "unknown"),
    ]
