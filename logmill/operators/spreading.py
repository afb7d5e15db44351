"""Label propagation and connected components over lines that share a template or cluster."""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
)

from logmill.functions.labels import is_resolved
from logmill.runtime.scratch import (
    materialize,
    materialize_with_count,
    run_concurrently,
)
from logmill.runtime.sizes import join_lookup_table

_LINK_COLUMNS = ["model_template", "cluster_id"]


def propagate_labels(lines: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Propagate each resolved ``final_label`` transitively through shared templates and clusters.

    Adds ``label`` and the propagation ``round`` that assigned it. Already labelled lines have
    round 0, and both columns are null for unreachable lines. A template or cluster propagates the
    label of its first labelled line, and templates take precedence over clusters.

    Lines with the same template and cluster are processed as one group. Once a key has a label,
    all its lines are labelled in that round, so only the most recently labelled groups can
    propagate anything new. This is a breadth-first search over the groups.
    """
    seed_label = when(is_resolved("final_label"), col("final_label"))
    groups, frontier_size = materialize_with_count(
        lines.groupBy(*_LINK_COLUMNS, seed_label.alias("label")).agg(
            F.min(struct(*order_by)).alias("first")
        ),
        weight=isnotnull("label"),
    )
    labels_by_round = []
    for round_no in count():
        frontier = groups.filter(isnotnull("label"))
        labels_by_round.append(
            frontier.select(
                *_LINK_COLUMNS, "label", lit(round_no).cast("long").alias("round")
            )
        )
        if not frontier_size:
            break
        next_groups = _propagate_one_round(
            frontier, groups.filter(isnull("label")).drop("label")
        )
        groups, frontier_size = materialize_with_count(
            next_groups, weight=isnotnull("label")
        )

    propagated = reduce(DataFrame.union, labels_by_round).filter(col("round") > 0)
    return join_lookup_table(lines, propagated, _LINK_COLUMNS).select(
        *lines.columns,
        coalesce(seed_label, "label").alias("label"),
        when(seed_label.isNull(), col("round")).otherwise(0).alias("round"),
    )


def _propagate_one_round(frontier: DataFrame, unlabelled: DataFrame) -> DataFrame:
    def get_first_labels(df: DataFrame, key: str) -> DataFrame:
        return materialize(
            df.groupBy(key).agg(min_by("label", "first").alias(f"by_{key}"))
        )

    template_labels, cluster_labels = run_concurrently(
        frontier.sparkSession,
        lambda: get_first_labels(
            frontier.filter(col("model_template") != ""), "model_template"
        ),
        lambda: get_first_labels(frontier, "cluster_id"),
    )
    return (
        unlabelled.join(template_labels, "model_template", "left")
        .join(cluster_labels, "cluster_id", "left")
        .select(
            *_LINK_COLUMNS,
            "first",
            coalesce("by_model_template", "by_cluster_id").alias("label"),
        )
    )


def link_cluster_families(lines: DataFrame) -> DataFrame:
    """Group clusters that share a non-empty template, directly or transitively, into families.

    Returns one row per cluster, with its family's lowest cluster id and size.
    """
    groups = materialize(lines.groupBy(*_LINK_COLUMNS).agg(F.count("*").alias("lines")))
    templated = groups.filter(col("model_template") != "")
    # Link each cluster to the template's lowest cluster id to avoid generating every pair.
    hubs = templated.groupBy("model_template").agg(F.min("cluster_id").alias("hub"))
    edges = join_lookup_table(templated, hubs, "model_template").select(
        "cluster_id", "hub"
    )
    roots = connected_components(edges).toDF("cluster_id", "root")

    clusters = (
        groups.groupBy("cluster_id")
        .agg(F.sum("lines").alias("lines"))
        .join(roots, "cluster_id", "left")
        .withColumn("family_id", coalesce("root", "cluster_id"))
    )
    families = clusters.groupBy("family_id").agg(
        F.count("*").alias("family_clusters"), F.sum("lines").alias("family_lines")
    )
    return join_lookup_table(clusters, families, "family_id").select(
        "cluster_id", *families.columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the lowest node in its component.

    Root nodes get no row of their own. Large-star and small-star steps alternate until only
    stars remain (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), so
    even long chains converge in a few iterations, and no adjacency list is ever collected.
    """
    edges = _canonicalize_edges(edges)
    while True:
        symmetric_edges = edges.union(edges.select("low", "high")).toDF("node", "other")
        num_lower_neighbours = count_if(col("other") < col("node"))
        nodes, num_unconverged = materialize_with_count(
            symmetric_edges.groupBy("node").agg(
                least("node", F.min("other")).alias("lowest"),
                ((num_lower_neighbours > 0) & (F.count("*") > 1)).alias("unfinished"),
            ),
            weight=col("unfinished"),
        )
        if not num_unconverged:
            return edges.toDF("node", "root")
        large_star = edges.join(nodes.withColumnRenamed("node", "low"), "low").select(
            "high", "lowest"
        )
        roots = large_star.groupBy("high").agg(F.min("lowest").alias("root"))
        small_star = join_lookup_table(large_star, roots, "high")
        edges = _canonicalize_edges(
            small_star.select(explode(array("high", "lowest")), "root")
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the higher to the lower node, drop self-loops and deduplicate."""
    endpoints = edges.columns
    oriented = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    return materialize(oriented.filter("high != low").distinct())
