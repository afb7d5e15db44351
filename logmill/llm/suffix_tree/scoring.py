"""Score the probability of texts under a suffix tree model of any size.

A bounded number of the most frequent n-grams is broadcast to every task, which resolves most tokens
and all hot keys without a shuffle. The remaining n-grams are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
    when,
)

from logmill.llm.batches import iter_chunks, map_batches, get_column_type
from logmill.llm.bloom import BloomFilter
from logmill.llm.strings import Strings, to_list_array, lengths_to_offsets, sums
from logmill.llm.suffix_tree.counting import Tokens
from logmill.llm.suffix_tree.fitting import SuffixTree
from logmill.runtime.scratch import materialize

MAX_BROADCAST_NGRAMS = 1_500_000


@dataclass(frozen=True)
class _TopNGrams:
    """Weights and counts of the top n-grams, and a Bloom filter of the remaining non-unigrams."""

    keys: pd.Index
    weights: np.ndarray
    counts: np.ndarray
    others: BloomFilter | None


def score_texts(
    docs: DataFrame,
    tree: SuffixTree,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_sent: int = MAX_BROADCAST_NGRAMS,
) -> DataFrame:
    """Return one row per document: id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the tokens, each conditioned on its longest suffix state,
    and ``base_score`` uses the root state only. Known tokens are those seen in training. A null or
    empty text counts as one end token, and long texts are not truncated. Duplicate rows are scored
    separately, and empty input returns no rows. Other columns are not read. ``most_sent`` caps the
    number of broadcast n-grams; it affects execution only, not the result.
    """
    top_ngrams = _collect_top_ngrams(tree, most_sent)
    depth = tree.depth

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, strings in iter_chunks(batches, "text"):
            yield pa.record_batch(
                {"id": chunk["id"], **_traverse_tree(strings, top_ngrams, depth)}
            )

    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    schema = (
        f"id {get_column_type(texts, 'id')}, n_tokens long, known long, root double, weight double, "
        "open array<long>"
    )
    partial_scores = materialize(
        map_batches(texts, score_batches, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    joined_scores = (
        partial_scores.select("row", explode("open").alias("key"))
        .join(tree.grams, "key")
        .select(
            "row",
            col("is_word").cast("long").alias("known"),
            when(col("is_word"), log10(col("count") + 1)).alias("root"),
            "weight",
        )
    )
    base_score = F.sum("root") - F.max("n_tokens") * math.log10(
        tree.tokens + tree.vocabulary + 1
    )
    return (
        partial_scores.drop("open")
        .unionByName(joined_scores, allowMissingColumns=True)
        .groupBy("row")
        .agg(
            F.max("id"),
            F.max("n_tokens"),
            F.sum("known"),
            base_score,
            base_score + F.sum("weight"),
        )
        .drop("row")
        .toDF(id_col, "n_tokens", "n_known", "base_score", "score")
    )


def _collect_top_ngrams(tree: SuffixTree, max_ngrams: int) -> _TopNGrams:
    """Collect at most ``max_ngrams`` of the most frequent n-grams, in whole log2 count buckets."""
    count_bucket = floor(log2(col("count") / tree.min_count))
    histogram = tree.grams.groupBy(count_bucket).agg(
        count("*"), count_if(~col("is_word"))
    )
    min_bucket = math.inf
    running_total = 0
    num_remaining_phrases = 0
    for bucket, num_ngrams, num_phrases in sorted(histogram.collect(), reverse=True):
        running_total += num_ngrams
        if running_total <= max_ngrams and bucket >= 0:
            min_bucket = bucket
        else:
            num_remaining_phrases += num_phrases
    selected = (
        tree.grams.where(count_bucket >= min_bucket)
        .select("key", "weight", "count")
        .toArrow()
    )
    keys, weights, counts = (column.to_numpy() for column in selected.columns)
    remaining = tree.grams.where((count_bucket < min_bucket) & ~col("is_word"))
    bloom = (
        BloomFilter.of(remaining, "key", num_remaining_phrases)
        if num_remaining_phrases
        else None
    )
    # Missing keys get index -1, which selects the zeros appended here.
    return _TopNGrams(
        pd.Index(keys), np.append(weights, 0), np.append(counts, 0), bloom
    )


def _traverse_tree(
    texts: Strings, top_ngrams: _TopNGrams, depth: int
) -> dict[str, np.ndarray | pa.Array]:
    """Look up each token's contexts in ``top_ngrams``, returning unresolved keys in ``open``."""
    tokens = Tokens(texts)
    levels = list(tokens.grams(depth))
    keys = np.column_stack([ngrams.keys for ngrams in levels]).view(np.int64)
    in_bounds = np.column_stack([ngrams.within for ngrams in levels])
    indices = np.where(
        in_bounds, top_ngrams.keys.get_indexer(keys.ravel()).reshape(keys.shape), -1
    )
    unresolved = in_bounds & (indices < 0)
    for level, ngrams in enumerate(levels[1:], 1):
        unresolved[:, level] &= (
            top_ngrams.others.may_hold(ngrams.keys) if top_ngrams.others else False
        )
    text_offsets = tokens.by_text
    return {
        "n_tokens": np.diff(text_offsets),
        "known": sums(indices[:, 0] >= 0, text_offsets),
        "root": sums(np.log10(top_ngrams.counts[indices[:, 0]] + 1), text_offsets),
        "weight": sums(top_ngrams.weights[indices.ravel()], text_offsets * len(levels)),
        "open": to_list_array(
            keys[unresolved], lengths_to_offsets(unresolved.sum(axis=1))[text_offsets]
        ),
    }
