"""Replicate a leaf's history to its slices so that each can rebuild its initial state.

The history has a row for each saved cluster and each line that created or changed a cluster,
with its ``_cluster`` and source ``_slice`` (null for saved clusters). Both replay functions
return copies of these rows with ``_slice`` set to a later slice that must replay them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    lit,
    posexplode_outer,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from logmill.functions.text import tokens
from logmill.runtime.sizes import join_lookup_table


def replay_full_history(history: DataFrame, slice_ranges: DataFrame) -> DataFrame:
    """Replicate all of a leaf's earlier history to each of its slices in ``[_from, _to)``."""
    first = greatest(col("_slice") + 1, "_from")
    last = col("_to") - 1
    target_slices = explode(when(first <= last, sequence(first, last)))
    return (
        history.join(slice_ranges, "_leaf")
        .withColumn("_slice", target_slices)
        .select(history.columns)
    )


def replay_relevant_history(history: DataFrame, lines: DataFrame) -> DataFrame:
    """Replicate to each slice the earlier history of only the clusters its ``lines`` could match.

    Pruning whole clusters does not affect the others: an unmatched line stays unmatched, and a
    line's best cluster stays the same.

    Uses prefix filtering. A line assigned to a cluster shares at least k tokens with the cluster's
    first text, where k is derived from the threshold. At least one of them is outside that text's
    k - 1 most frequent tokens, so only the remaining, rarer tokens are needed as join keys.
    """
    cluster_key = ["_leaf", "_cluster"]
    first_texts = history.filter(col("_position").eqNullSafe(col("_cluster._founder")))
    terms = _explode_terms(first_texts, *cluster_key, "_threshold")
    frequency_window = Window.partitionBy(*cluster_key).orderBy(desc("count"), "_term")
    rare_terms = (
        join_lookup_table(terms, terms.groupBy("_term").count(), "_term")
        .withColumn("share", row_number().over(frequency_window) / col("_length"))
        .filter("share >= _threshold")
        .select(*cluster_key, "_term")
    )
    slice_terms = (
        _explode_terms(lines, "_slice")
        .selectExpr("_slice AS _reader", "_term")
        .distinct()
    )
    candidates = (
        join_lookup_table(slice_terms, rare_terms, "_term", "inner")
        .select(*cluster_key, "_reader")
        .distinct()
    )
    return (
        candidates.join(history, cluster_key)
        .filter("_slice IS NULL OR _slice < _reader")
        .drop("_slice")
        .withColumnRenamed("_reader", "_slice")
    )


def _explode_terms(texts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode texts to one row per token, hashed with its leaf and position.

    Hash collisions are harmless: they only cause extra rows to be replayed.
    """
    tokenized = texts.withColumn("_tokens", tokens("_text"))
    length = greatest(size("_tokens"), lit(1))
    exploded = tokenized.withColumn("_length", length).select(
        "*", posexplode_outer("_tokens")
    )
    return exploded.select(
        *passthrough_cols, "_length", xxhash64("_leaf", "pos", "col").alias("_term")
    )
