"""Near-duplicate detection using a Jaccard similarity join and connected components.

A document's shingle set contains its distinct n-grams of ``width`` words, with ASCII letters
lower-cased. A shorter text produces one shingle. A null, empty or blank text has an empty set and
matches nothing. Two documents match if their Jaccard similarity is at least ``percent`` / 100. The
comparison uses integers, so pairs exactly at the threshold match. Shingles are compared by their
58-bit hashes.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from logmill.llm.batches import document_key, map_batches
from logmill.llm.jaccard import candidates
from logmill.llm.jaccard.sets import build_shingle_sets
from logmill.operators.spreading import connected_components
from logmill.runtime.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_sums,
)
from logmill.runtime.sizes import broadcast_if_small, exclude_known_keys
from logmill.sources.tables import empty_dataframe

# Run the full join once it needs at most this many comparisons per posting, on average.
_COMPARISON_BUDGET = 16
_EDGES_PER_TASK = 1_000_000


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Return each document's id, ``n_shingles``, ``component_id`` and ``component_size``.

    Each connected component of the similarity graph is identified by its smallest non-null id.
    Repeated rows count as duplicates of each other. Large near-duplicate clusters are connected
    without an all-pairs comparison, and no edge between two clusters is missed.

    A null or empty text has no shingles and forms a singleton component. Long texts are not
    truncated. Empty input returns no rows. Other columns are not read.
    """
    return _assign_components(docs, id_col, text_col, width, percent).select(
        col("doc.id").alias(id_col),
        col("size").alias("n_shingles"),
        col("first.id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    Null ids sort last. Rows with the same id and text are deduplicated, but rows without words
    match nothing and are all kept. Long texts are not truncated. Empty input returns no rows.
    """
    dedup_decisions = materialize(
        _assign_components(docs, id_col, text_col, width, percent)
        .filter("component_size > 1")
        .groupBy("doc")
        .agg(
            bool_or(col("doc") == col("first")).alias("stays"),
            F.count("*").alias("rows"),
        )
        .filter("NOT stays OR rows > 1")
    )
    keyed = docs.select(
        document_key(id_col, text_col).alias("doc"), struct("*").alias("row")
    )
    retained_rows = keyed.join(dedup_decisions, "doc", "left_anti")
    duplicate_keys = dedup_decisions.filter("stays")
    if not duplicate_keys.isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("doc").orderBy(to_json("row"))
        )
        ranked = keyed.join(duplicate_keys, "doc", "left_semi").withColumn(
            "place", row_number
        )
        retained_rows = retained_rows.union(ranked.filter("place = 1").drop("place"))
    return retained_rows.select("row.*")


def find_similar_pairs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of equivalence classes, and each document's class membership.

    The pairs have ``left_id``, ``right_id`` and ``similarity``. The membership table has the
    document id and ``class_id``, the smallest id with an identical shingle set. The number of pairs
    is quadratic in cluster size; ``near_duplicate_groups`` avoids enumerating them.
    """
    sets, classes, distinct_sets, _ = _build_equivalence_classes(
        docs, id_col, text_col, width, percent
    )
    postings = candidates.build_prefix_postings(
        distinct_sets.withColumn("group", col("member")), percent
    )
    cross_group, _ = _find_cross_group_postings(postings, percent, 0)
    pairs = candidates.find_cross_group_pairs(
        cross_group, percent, candidates.POSTINGS_PER_SLICE
    )
    edges = candidates.verify_pairs(pairs, distinct_sets, percent).dropna()
    for side in ("low", "high"):
        edges = edges.join(
            classes.select("member", "first.id").toDF(side, f"{side}_id"), side
        )
    edges = edges.select(
        least("low_id", "high_id").alias("left_id"),
        greatest("low_id", "high_id").alias("right_id"),
        "similarity",
    )
    singletons = sets.filter(isnull("fingerprint")).select("doc.id", "doc.id")
    membership = sets.join(classes, "fingerprint").select("doc.id", "first.id")
    return edges, membership.union(singletons).toDF(id_col, "class_id")


def _build_equivalence_classes(
    docs: DataFrame, id_col: str, text_col: str, width: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """Return all sets, their equivalence classes, one set per class, and the class count."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent between 1 and 100")
    keyed = docs.select(
        document_key(id_col, text_col).alias("doc"), col(text_col).alias("text")
    )
    sets = build_shingle_sets(keyed, width, percent)
    candidate_sets = sets.filter(isnotnull("fingerprint"))
    classes, num_classes = materialize_with_count(
        candidate_sets.groupBy("fingerprint").agg(
            F.min("member").alias("member"),
            _min_doc_by_id("doc"),
            F.count("*").alias("copies"),
        )
    )
    representatives = broadcast_if_small(classes.select("member"), num_classes)
    distinct_sets = candidate_sets.select("member", "size", "shared").join(
        representatives, "member", "left_semi"
    )
    return sets.drop("member"), classes, materialize(distinct_sets), num_classes


def _min_doc_by_id(doc_col: str) -> Column:
    return min_by(doc_col, struct(isnull(f"{doc_col}.id"), doc_col)).alias("first")


def _assign_components(
    docs: DataFrame, id_col: str, text_col: str, width: int, percent: int
) -> DataFrame:
    """Return each ``doc`` with its set ``size`` and its component's ``first`` document and size."""
    sets, classes, distinct_sets, num_classes = _build_equivalence_classes(
        docs, id_col, text_col, width, percent
    )
    classes = _assign_groups(
        classes, _cluster_similar_sets(distinct_sets, num_classes, percent), num_classes
    )
    components = classes.groupBy("group").agg(
        _min_doc_by_id("first"), F.sum("copies").alias("component_size")
    )
    class_components = classes.select("fingerprint", "group").join(
        broadcast_if_small(materialize(components), num_classes), "group"
    )
    clustered = sets.join(
        broadcast_if_small(class_components, num_classes), "fingerprint"
    )
    singletons = sets.filter(isnull("fingerprint")).select("doc", "size", "doc", lit(1))
    return clustered.select("doc", "size", "first", "component_size").union(singletons)


def _cluster_similar_sets(sets: DataFrame, num_sets: int, percent: int) -> DataFrame:
    """Return the ``group`` of every ``member`` connected to a lower-numbered member.

    Each set is first compared with a single leader, which merges large near-duplicate clusters in
    linear time. This repeats while it at least halves the cost and the full join is still too
    expensive. The full join then covers all cross-group pairs. No pair is verified twice.
    """
    spark = sets.sparkSession
    groups = empty_dataframe(spark, "member long, group long")
    verified = empty_dataframe(spark, "low long, high long")
    previous_cost = math.inf
    for iteration in count():
        postings = candidates.build_prefix_postings(
            _assign_groups(sets, groups, num_sets), percent
        )
        cross_group, totals = _find_cross_group_postings(postings, percent, iteration)
        cost = totals["comparisons"]
        within_budget = cost <= _COMPARISON_BUDGET * totals["postings"]
        is_final = iteration > 0 and (within_budget or 2 * cost > previous_cost)
        if not cost:
            return groups
        if is_final:
            pairs = candidates.find_cross_group_pairs(
                cross_group, percent, candidates.POSTINGS_PER_SLICE
            )
        else:
            pairs = candidates.find_leader_pairs(cross_group, percent)
        scored_pairs, num_edges = materialize_with_count(
            candidates.verify_pairs(
                exclude_known_keys(pairs, verified, ["low", "high"]), sets, percent
            ),
            weight=isnotnull("similarity"),
        )
        if num_edges:
            groups = _find_connected_components(
                groups.union(scored_pairs.dropna().select("low", "high"))
            )
        if is_final:
            return groups
        verified = verified.union(scored_pairs.select("low", "high"))
        previous_cost = cost


def _assign_groups(df: DataFrame, groups: DataFrame, max_group_rows: int) -> DataFrame:
    joined = df.join(broadcast_if_small(groups, max_group_rows), "member", "left")
    return joined.withColumn("group", coalesce("group", "member"))


def _find_cross_group_postings(
    postings: DataFrame, percent: int, iteration: int
) -> tuple[DataFrame, dict[str, int]]:
    """Return the postings of tokens that occur in multiple groups, and their estimated join cost.

    Each row gets its token's ``postings`` count and ``leader``, a posting from the largest group.
    The first iteration picks the set with the lowest fraction of unique shingles as the leader;
    later iterations pick one pseudo-randomly.
    """
    priority = (
        xxhash64("member", lit(iteration)) if iteration else col("shared") / col("size")
    )
    posting = struct(priority.alias("merit"), "member", "size", "remaining")
    token_stats = (
        postings.groupBy("token", "group")
        .agg(
            F.count("*").alias("held"),
            F.min("size").alias("least"),
            F.max(posting).alias("best"),
        )
        .groupBy("token")
        .agg(
            F.sum("held").alias("postings"),
            F.min("least").alias("least"),
            F.max(struct("held", "best.*", "group")).alias("leader"),
        )
        .filter("postings > leader.held")
    )
    comparisons = expr("least(double(postings - leader.held) * postings, 1e12)")
    token_stats, totals = materialize_with_sums(
        token_stats, {"postings": col("postings"), "comparisons": comparisons}
    )
    # A posting that fails the positional filter against the token's smallest set fails for all sets.
    positional_filter = expr(
        f"{100 + percent}L * remaining >= {percent} * (size + least)"
    )
    return postings.join(token_stats, "token").filter(positional_filter), totals


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components, first contracting each partition's edges to star graphs."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if endpoints:
            yield pa.record_batch(
                list(_contract_to_stars(np.hstack(endpoints))), ["member", "group"]
            )

    num_partitions = math.ceil(edges.count() / _EDGES_PER_TASK)
    star_edges = edges.repartition(num_partitions).transform(
        map_batches, contract_partition, "member long, group long"
    )
    return connected_components(star_edges).toDF("member", "group")


def _contract_to_stars(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes in ``edges`` and, for each, the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    return nodes, nodes[root]
