"""Route each text to a leaf of Drain's prefix tree, represented as a table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from logmill.functions.text import WILDCARD, first_token_without_digit, token_count
from logmill.runtime.scratch import materialize_with_count


@dataclass(frozen=True)
class Routing:
    """Texts with their ``_leaf``, a sample of them, and their approximate row count."""

    texts: DataFrame
    sample: DataFrame
    approximate_count: int


def route_to_leaves(
    texts: DataFrame, group_cols: list[str], max_children: int, sample_step: int
) -> Routing:
    """Derive a ``_leaf`` key for each ``_text`` from its group, token count and first token.

    Within a token count, the earliest ``max_children - 1`` first tokens without digits each get
    their own leaf. All other texts share the wildcard leaf. Routing is independent of cluster
    state, so a single aggregation builds the whole tree.

    Most lines start with a timestamp and so cannot create a leaf. The aggregation samples one in
    ``sample_step`` of those to estimate their count. The sample only affects partitioning.
    """
    branch_key = ["_node", "_head"]
    keyed_texts = texts.withColumns(
        {
            "_node": concat_ws(" ", token_count(col("_text")), *group_cols),
            "_head": coalesce(first_token_without_digit("_text"), lit(WILDCARD)),
        }
    )
    can_create_leaf = col("_head") != WILDCARD
    is_sampled = (
        pmod(xxhash64("_position", "_saved_id", *group_cols), lit(sample_step)) == 0
    )
    branches, approximate_count = materialize_with_count(
        keyed_texts.filter(is_sampled | can_create_leaf)
        .groupBy(*branch_key)
        .agg(
            F.min(struct("_own", "_saved_id", "_position")).alias("first"),
            (count_if(is_sampled) * sample_step).alias("rows"),
        ),
        weight=col("rows"),
    )
    dedicated_leaves = (
        branches.filter(can_create_leaf)
        .withColumn(
            "rank", row_number().over(Window.partitionBy("_node").orderBy("first"))
        )
        .filter(col("rank") < max_children)
        .select(*branch_key, col("_head").alias("_route"))
    )
    routed = (
        keyed_texts.join(dedicated_leaves, branch_key, "left")
        .withColumn("_leaf", concat_ws(" ", coalesce("_route", lit(WILDCARD)), "_node"))
        .drop(*branch_key, "_route")
    )
    return Routing(routed, routed.filter(is_sampled), approximate_count)
