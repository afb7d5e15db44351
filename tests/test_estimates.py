"""Test that sketch estimates match the exact counts within their error bounds."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from logmill.operators import sketches
from logmill.queries import template_reports
from tests.brute_force.tables import distinct, group_by, load


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, odd_dir, data_dir):
    return odd_dir if request.param == "odd" else str(data_dir / request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_template_cardinality(spark, folder):
    pairs = load(folder).pairs
    groups = {
        ("dataset", key["dataset"]): rows for key, rows in group_by(pairs, "dataset")
    }
    groups["all", ""] = pairs
    actual = template_reports.approx_template_cardinality(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for scope, dataset, line_count, *estimates in actual:
        rows = groups[scope, dataset]
        assert line_count == len(rows)
        assert estimates == approx_count(
            [distinct(rows, c) for c in ("message", "baseline", "template")]
        )


def test_approx_frequent_templates(spark, folder):
    counts = Counter(row["model_template"] for row in load(folder).described)
    del counts[""]
    total = counts.total()
    actual = dict(template_reports.approx_frequent_templates(spark, folder).collect())
    assert {
        template for template, count in counts.items() if count >= 0.005 * total
    } <= set(actual)
    for template, estimate in actual.items():
        assert counts[template] >= 0.004 * total
        assert abs(estimate - counts[template]) <= 0.001 * total


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    value = (
        when(bucket < 5, "often")
        .when(bucket < 8, "less")
        .otherwise(col("id").cast("string"))
    )
    (row,) = sketches.approx_frequent(
        spark.range(1_000_000).select(value.alias("v")), "v"
    ).collect()
    assert row == ("often", pytest.approx(5000, abs=400))


def test_approx_template_growth(spark, folder):
    tables = load(folder)
    upload_dates = {
        upload["upload_id"]: upload["created_at"].date() for upload in tables.uploads
    }
    dated_rows = [
        row | {"day": upload_dates[row["upload_id"]]}
        for row in tables.described
        if row["model_template"] and row["upload_id"] in upload_dates
    ]
    actual = template_reports.approx_template_growth(spark, folder).collect()
    assert sorted(row.day for row in actual) == sorted(
        {row["day"] for row in dated_rows}
    )
    for day, line_count, daily_count, cumulative_count in actual:
        assert line_count == sum(row["day"] == day for row in dated_rows)
        assert daily_count == approx_count(
            distinct((r for r in dated_rows if r["day"] == day), "model_template")
        )
        assert cumulative_count == approx_count(
            distinct((r for r in dated_rows if r["day"] <= day), "model_template")
        )
