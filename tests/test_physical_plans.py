"""Tests for the physical plan properties that determine how well queries scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, md5, spark_partition_id, when

from logmill.functions import text
from logmill.operators.labelling import label_batches, label_logs
from logmill.plans.labelling import load_knowledge
from logmill.queries import labelling, parsing, template_reports
from logmill.queries.inputs import UPLOAD_KEY, create_scratch_store, upload_lines
from logmill.runtime.scratch import materialize_partitioned
from logmill.runtime.sizes import join_lookup_table, exclude_known_keys
from tests.support import make_df, settings, values


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def folder(spark, data_dir):
    """Yield the dataset path, using small input splits to simulate reading large tables."""
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        yield str(data_dir / "sf0.01")


@pytest.mark.parametrize(
    "query",
    [
        parsing.extract_bracket_time,
        parsing.extract_header_time,
        parsing.extract_level_component,
        parsing.mask_templates,
        labelling.apply_rules,
        labelling.enrich_labels,
        labelling.recall_by_template,
    ],
)
def test_row_level_queries_avoid_python_udfs_and_shuffles(
    spark, folder, plan_of, query
):
    plan = plan_of(query(spark, folder))
    assert "Python" not in plan
    assert "Exchange" not in plan.replace("BroadcastExchange", "")


def test_template_filter_does_not_recompute_template(spark, folder, plan_of):
    baseline_count = plan_of(parsing.mask_templates(spark, folder)).count(
        "regexp_replace"
    )
    plan = plan_of(template_reports.template_counts(spark, folder))
    assert plan.count("regexp_replace") == baseline_count
    assert "ReadSchema: struct<source_file:string,line:string>" in plan


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written during a test."""
    plans = []

    def spy_write(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return DataFrameWriter(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(spy_write))
    return plans


def test_labels_are_attached_with_single_join(spark, odd_dir, plan_of):
    knowledge = load_knowledge(create_scratch_store(spark, odd_dir))
    result = label_logs(upload_lines(spark, odd_dir), UPLOAD_KEY, knowledge)
    assert (
        plan_of(result.lines).count("Join") == plan_of(result.mined).count("Join") + 1
    )


def test_top_templates_applies_partial_limit_before_shuffle(spark, folder, plan_of):
    assert "row_number(), 20, Partial" in plan_of(
        template_reports.top_templates(spark, folder)
    )


def test_uses_skew_join_when_lookup_table_is_too_large_to_broadcast(spark, plan_of):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(300_000, numPartitions=8).select(
        skewed_key, md5(col("id").cast("string"))
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, skew_conf):
        joined_df = join_lookup_table(df, df.groupBy("key").count(), "key")
        assert joined_df.toArrow().num_rows == 300_000
    assert "SortMergeJoin(skew=true)" in plan_of(joined_df)


def test_known_keys_are_excluded_after_aggregation(spark, plan_of):
    counts_df = spark.range(10).groupBy("id").count()
    plan = plan_of(exclude_known_keys(counts_df, spark.range(5), ["id"]))
    assert plan.index("Join") < plan.index("HashAggregate")


def test_multi_batch_grouping_avoids_sort_aggregate(spark, written_plans):
    rows = [
        (job, n, "both", "all well")
        for job, n in [(1, 7), (1, 3), (1, 3), (2, 5), (2, None)]
    ]
    lines_df = make_df(spark, rows, "job long, n long, job_mode string, raw string")
    result = label_batches(
        lines_df, ["job", "n"], load_knowledge(create_scratch_store(spark))
    )
    (grouping_plan,) = (
        plan for plan in written_plans if re.search(r"keys?=\[.*job_mode", plan)
    )
    assert "SortAggregate" not in grouping_plan
    assert values(result.groups, "first", "lines") == [((1, 3), 3), ((2, None), 2)]


def test_partition_written_by_one_task_is_read_in_parallel(spark):
    df = spark.range(200_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS raw", "0 AS turn"
    )
    materialized_df = materialize_partitioned(df, "turn")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200k"}):
        partition_sizes = values(
            materialized_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) <= 40_000


def test_single_batch_uses_hash_as_leading_sort_key(spark, written_plans, plan_of):
    lines_df = make_df(
        spark,
        [(1, "all well"), (2, "disk full"), (3, "all well")],
        "n long, raw string",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = label_logs(
            lines_df, ["n"], load_knowledge(create_scratch_store(spark))
        )
        assert re.search(
            r"SortMergeJoin \[_hash#[^\]]*model_template", plan_of(result.lines)
        )
        assert values(result.lines, "n", "final_label") == [
            (n, "unknown") for n in (1, 2, 3)
        ]
    assert any(
        re.search(r"Sort \[_groupingexpression.*model_template", p)
        for p in written_plans
    )
    assert values(result.groups, "model_template", "lines") == [
        ("all well", 2),
        ("disk full", 1),
    ]
