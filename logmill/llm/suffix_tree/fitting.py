"""Fit the suffix tree top-down, selecting states and estimating their next-token probabilities."""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    log10,
    when,
)

from logmill.llm.batches import part_count, count_text_bytes
from logmill.llm.bloom import BloomFilter
from logmill.llm.suffix_tree.counting import count_ngrams
from logmill.runtime.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_sums,
)

# Bytes of input text per n-gram shard. Each shard is aggregated as a single group.
_SHARD_BYTES = 16 << 20


@dataclass(frozen=True)
class SuffixTree:
    """A suffix tree stored as an n-gram table with ``key``, ``count``, ``is_word`` and ``weight``.

    A token's probability comes from its longest matching suffix state. Along the path from the root
    to that state, each state multiplies the probability by its backoff factor and, if it has an
    explicit entry for the token, by the ratio that converts the result to its own estimate. An
    n-gram's weight is the log10 of the product of its backoff factor (as a context) and its ratio
    (as a context plus token), so weights are additive over a text.

    At the root, a word seen ``c`` times has probability ``(c + 1) / (tokens + vocabulary + 1)``.
    """

    grams: DataFrame
    depth: int
    min_count: int
    tokens: int
    vocabulary: int


def fit_suffix_tree(
    docs: DataFrame,
    text_col: str = "text",
    depth: int = 3,
    min_count: int = 16,
    discount: float = 0.75,
) -> SuffixTree:
    """Fit a suffix tree on all texts, with contexts of up to ``depth`` tokens.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-text token.
    A null text yields only that token. Rows are not deduplicated.

    Smoothing uses absolute discounting with backoff. Tokens that follow a context at least
    ``min_count`` times get an explicit entry, with their count reduced by ``discount``. All other
    tokens share the remaining probability mass in the proportions of the next shorter state. A
    context becomes a state only if its KL divergence from that state, times its count, exceeds the
    Bayesian information criterion (BIC) penalty for its explicit entries.
    """
    if not 0 < discount < min_count:
        raise ValueError("discount must lie between 0 and min_count")
    texts_df = docs.select(col(text_col).alias("text"))
    num_shards = part_count(texts_df, count_text_bytes(texts_df, "text"), _SHARD_BYTES)
    is_frequent = col("count") >= min_count
    unigrams_df, totals = materialize_with_sums(
        count_ngrams(texts_df, 0, 1, num_shards).select("key", "count"),
        {"tokens": col("count"), "vocabulary": lit(1), "frequent": is_frequent},
    )
    num_tokens = totals["tokens"]
    vocab_size = totals["vocabulary"]
    num_frequent = totals["frequent"]
    level_df = unigrams_df.filter(is_frequent).withColumn(
        "p", (col("count") + 1) / (num_tokens + vocab_size + 1)
    )
    weight_dfs = [
        unigrams_df.selectExpr("key", "count", "true AS is_word", "0D AS weight")
    ]
    for length in range(1, depth + 1):
        if not num_frequent:
            break
        bloom_filter = BloomFilter.of(level_df, "key", num_frequent)
        ngrams_df, num_frequent = materialize_with_count(
            count_ngrams(texts_df, length, min_count, num_shards, bloom_filter)
        )
        level_df, level_weights_df = _fit_tree_level(
            ngrams_df, level_df, discount, price=math.log(num_tokens) / 2
        )
        weight_dfs.append(level_weights_df.select("key", "count", lit(False), "weight"))
    ngrams_df = (
        reduce(DataFrame.union, weight_dfs)
        .groupBy("key")
        .agg(
            *(F.max(name).alias(name) for name in ("count", "is_word")), F.sum("weight")
        )
        .toDF("key", "count", "is_word", "weight")
    )
    return SuffixTree(materialize(ngrams_df), depth, min_count, num_tokens, vocab_size)


def _fit_tree_level(
    ngrams_df: DataFrame, prev_level_df: DataFrame, discount: float, price: float
) -> tuple[DataFrame, DataFrame]:
    """Select the states of one context length. Return n-gram probabilities ``p`` and new weights.

    ``price`` is the BIC penalty per explicit entry. A rejected context inherits its parent's
    probabilities, so a longer context can still become a state.
    """
    edges_df = materialize(
        ngrams_df.join(
            prev_level_df.select("key", "count").toDF("context", "seen"), "context"
        )
        .join(prev_level_df.select("key", "p").toDF("parent", "inherited"), "parent")
        .drop("parent")
    )
    count = col("count")
    context_count = col("seen")
    parent_prob = col("inherited")
    context_stats_df = edges_df.groupBy("context", "seen").agg(
        F.count("*").alias("listed"),
        (context_count - F.sum(count)).alias("others"),
        greatest(1 - F.sum(parent_prob), lit(1e-12)).alias("others_inherited"),
        F.sum(count * log(count / context_count / parent_prob)).alias("gain"),
    )
    divergence = expr(
        "gain + if(others > 0, others * ln(others / seen / others_inherited), 0)"
    )
    backoff_mass = (col("others") + discount * col("listed")) / context_count
    states_df = materialize(
        context_stats_df.filter(divergence > price * col("listed")).select(
            "context",
            "seen",
            (backoff_mass / col("others_inherited")).alias("back_off"),
        )
    )
    discounted_prob = (count - discount) / context_count
    level_df = materialize(
        edges_df.join(states_df.drop("seen"), "context", "left").select(
            "key",
            "count",
            when(isnull("back_off"), parent_prob).otherwise(discounted_prob).alias("p"),
            log10(discounted_prob / parent_prob / col("back_off")).alias("weight"),
        )
    )
    explicit_weights_df = level_df.filter(isnotnull("weight")).select(
        "key", "count", "weight"
    )
    return level_df, explicit_weights_df.union(
        states_df.select("context", "seen", log10("back_off"))
    )
