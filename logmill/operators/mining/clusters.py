"""Distributed Drain clustering, equivalent to a single sequential pass over all lines.

A text is compared only with the clusters in its *leaf*: those with the same token count and first
token. Similarity is the fraction of positions where the text matches a constant token of the
template. If the best similarity meets the threshold, the text is assigned to that cluster and
the differing template positions become ``<*>``. Otherwise, it creates a new cluster.

Leaves are independent, so they are the unit of parallelism:

1. ``routing`` finds each text's leaf with an aggregation and a join.
2. ``slicing`` splits skewed leaves into slices, and ``speculation`` computes the initial state
   of each slice so that they can be mined in parallel.
3. ``placing`` shuffles by leaf or slice, sorts, and streams the texts through Arrow batches. A
   task's state holds only clusters, not lines.
4. New clusters are numbered in order of their first line using a distributed running count.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from logmill.functions.text import has_text
from logmill.operators.mining.leaf import FOUNDED
from logmill.operators.mining.placing import place_texts
from logmill.operators.mining.routing import Routing, route_to_leaves
from logmill.operators.mining.slicing import split_skewed_leaves, compute_sample_step
from logmill.operators.mining.speculation import with_replays
from logmill.runtime.ordering import with_row_numbers
from logmill.runtime.scratch import (
    materialize,
    materialize_with_count,
    run_concurrently,
)
from logmill.runtime.sizes import broadcast_if_small


@dataclass(frozen=True)
class MiningSettings:
    """Clustering configuration.

    ``threshold`` is the minimum similarity for assigning a text to a cluster; if it is a column,
    it must be constant within each independent run. ``max_children`` is the maximum number of
    leaves per token count. ``slice_rows`` is the approximate maximum number of lines per task
    from a single leaf; it does not affect the result.
    """

    threshold: float | Column = 0.4
    max_children: int = 100
    slice_rows: int = 500_000

    def __post_init__(self):
        if not isinstance(self.threshold, Column) and not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {self.threshold}"
            )


DEFAULT_SETTINGS = MiningSettings()

_MIN_ROWS_PER_FILE = 20_000


def mine_clusters(
    lines: DataFrame,
    column: str,
    order: Sequence[str],
    saved: DataFrame | None = None,
    per: str | None = None,
    settings: MiningSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cluster the texts in ``column``, ordered by the unique key ``order``.

    Adds ``cluster_id``, ``cluster_template`` (as of just after the line), ``similarity`` (1 for
    a line that creates a cluster) and ``change`` (``founded``, ``widened`` or null). Blank texts
    share one cluster.

    Pass ``saved`` to resume from a catalog and preserve its cluster ids, or ``per`` to mine each
    value of that non-null column separately, with ids starting at 1 in each group. The two
    options are mutually exclusive.

    Runs eagerly. ``lines`` is read more than once, so materialize it first if ``column`` is
    expensive to compute.
    """
    if saved is not None and per:
        raise ValueError("separate runs cannot resume from one catalog")
    spark = lines.sparkSession
    group_cols = [per] if per else []
    texts = _union_lines_and_templates(lines, column, order, saved).withColumn(
        "_threshold", lit(settings.threshold)
    )
    routing, (max_saved_id, saved_count) = run_concurrently(
        spark,
        lambda: route_to_leaves(
            texts,
            group_cols,
            settings.max_children,
            compute_sample_step(settings.slice_rows),
        ),
        lambda: _get_max_id_and_count(saved),
    )
    if saved_count > max(routing.approximate_count // 2, settings.slice_rows // 10):
        routing = _prune_unused_leaves(routing)
    passthrough_cols = ["_text" if name == column else name for name in lines.columns]
    assigned, new_cluster_count = _place(routing, passthrough_cols, settings.slice_rows)
    new_clusters = assigned.filter(col("change") == FOUNDED).select(
        *group_cols, "_founder"
    )
    numbered = with_row_numbers(
        new_clusters, "_number", group_cols, ["_founder"], new_cluster_count
    )
    cluster_id = coalesce("_saved_id", col("_number") + max_saved_id).alias(
        "cluster_id"
    )
    return (
        assigned.join(
            broadcast_if_small(numbered, new_cluster_count),
            [*group_cols, "_founder"],
            "left",
        )
        .select(
            *passthrough_cols, cluster_id, "cluster_template", "similarity", "change"
        )
        .withColumnRenamed("_text", column)
    )


def _union_lines_and_templates(
    lines: DataFrame, column: str, order: Sequence[str], saved: DataFrame | None
) -> DataFrame:
    """Union lines with saved templates, adding internal columns used by ``placing``."""
    texts = lines.withColumnRenamed(column, "_text").withColumns(
        {
            "_position": struct(*order),
            "_saved_id": lit(None).cast("long"),
            "_own": lit(True),
        }
    )
    if saved is None:
        return texts
    is_matchable = has_text("cluster_template")
    if "takes_blank" in saved.columns:
        is_matchable |= col("takes_blank")
    templates = saved.filter(is_matchable).selectExpr(
        "cluster_template AS _text", "cluster_id AS _saved_id", "false AS _own"
    )
    return texts.unionByName(templates, allowMissingColumns=True)


def _get_max_id_and_count(saved: DataFrame | None) -> tuple[int, int]:
    if saved is None:
        return 0, 0
    return saved.selectExpr("coalesce(max(cluster_id), 0)", "count(*)").first()


def _prune_unused_leaves(routing: Routing) -> Routing:
    """Drop saved clusters in leaves with no input lines to reduce the shuffle for small batches."""
    active_leaves = materialize(routing.texts.filter("_own").select("_leaf").distinct())
    pruned = (
        df.join(active_leaves, "_leaf", "left_semi")
        for df in (routing.texts, routing.sample)
    )
    return Routing(*pruned, routing.approximate_count)


def _place(routing: Routing, kept: list[str], slice_rows: int) -> tuple[DataFrame, int]:
    """Cluster the routed texts and return the materialized result and the new cluster count."""
    parallelism = routing.texts.sparkSession.sparkContext.defaultParallelism
    row_count = routing.approximate_count
    texts = routing.texts.withColumn("_slice", lit(None).cast("int"))
    if row_count > slice_rows and (
        slices := split_skewed_leaves(routing.sample, slice_rows)
    ):
        texts = with_replays(texts, slices, slice_rows)
    assigned = place_texts(
        texts, kept, partitions=max(parallelism, 2 * math.ceil(row_count / slice_rows))
    )
    # Leaf sizes are skewed. Write large leaves to several files to balance downstream tasks.
    rows_per_file = max(_MIN_ROWS_PER_FILE, row_count // (4 * parallelism))
    return materialize_with_count(assigned, col("change") == FOUNDED, rows_per_file)
