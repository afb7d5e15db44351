"""Tests for connected components, label propagation, running totals and row numbering."""

import math
import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, desc, lit

from logmill.operators.spreading import connected_components, propagate_labels
from logmill.runtime.ordering import with_row_numbers, with_running_totals
from tests.brute_force.labels import propagated
from tests.support import assert_same_rows, make_df, values


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [*pairwise(chain), *((2000, n) for n in range(1000, 1500)), (5000, 5000)]
    components_df = connected_components(make_df(spark, edges, "a long, b long"))
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1500), 2000], 1000
    )
    assert values(components_df, "node", "root") == sorted(expected.items())


def test_labels_propagate_from_both_ends_of_chain(spark):
    chain_rows = [
        (n, f"t{n // 2}", (n + 1) // 2, {0: "left", 10: "right"}.get(n, ""))
        for n in range(11)
    ]
    extra_rows = [
        (11, "", 0, "unknown"),
        (12, "", 99, "unknown"),
        (13, "t0", 0, "late"),
    ]
    schema = "n long, model_template string, cluster_id long, final_label string"
    lines_df = make_df(spark, chain_rows + extra_rows, schema)
    assert_same_rows(
        propagate_labels(lines_df, ["n"]), propagated(lines_df.toArrow().to_pylist())
    )


@pytest.mark.parametrize("rows_per_range", [7, 1000])
def test_running_totals_accumulate_across_ranges(spark, rows_per_range):
    sum_exprs = {"rank": lit(1), "total": col("id")}
    totals_df = with_running_totals(
        spark.range(100), [desc("id")], sum_exprs, 100, rows_per_range
    )
    assert values(totals_df, "rank", "total") == list(
        enumerate(accumulate(range(99, -1, -1)), 1)
    )


def test_row_numbers_restart_in_each_group(spark):
    df = spark.range(100).selectExpr("id < 90 AS hot", "id")
    numbered_df = with_row_numbers(df, "number", ["hot"], ["id"], 100, rows_per_range=7)
    assert values(numbered_df, "id", "number") == [(n, n % 90 + 1) for n in range(100)]
