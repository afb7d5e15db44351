"""Exact n-gram counts for a corpus, computed one n-gram order at a time.

An n-gram's key is a 64-bit hash of two (n-1)-gram keys: its ``context`` (all but the last token)
and its ``parent`` (all but the first token).
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logmill.llm.batches import iter_chunks, map_batches, pack_arrays, unpack_arrays
from logmill.llm.bloom import BloomFilter
from logmill.llm.hashing import GOLDEN_GAMMA, combine_hashes, shard_bounds, hash_words
from logmill.llm.strings import Strings, concat_ranges

# End-of-text token. It also serves as the context of each text's first token.
BOUNDARY = GOLDEN_GAMMA
# Bytes of text per chunk. N-gram counts are pre-aggregated per chunk before the shuffle.
_CHUNK_BYTES = 8 << 20


class NGrams(NamedTuple):
    """The n-gram ending at each token. ``within`` marks those contained in a single text."""

    keys: np.ndarray
    contexts: np.ndarray
    parents: np.ndarray
    within: np.ndarray


class Tokens:
    """Word hashes for a batch of texts, with a boundary token after each text."""

    def __init__(self, texts: Strings):
        word_hashes, text_offsets = hash_words(texts)
        self.symbols = np.insert(word_hashes, text_offsets[1:], BOUNDARY)
        self.by_text = text_offsets + np.arange(len(text_offsets))

    def grams(self, depth: int) -> Iterator[NGrams]:
        """Yield the n-grams for each context length from 0 to ``depth``, inclusive."""
        history_lengths = concat_ranges(1, np.diff(self.by_text))
        contexts = np.zeros_like(self.symbols)
        parents = self.symbols
        for length in range(depth + 1):
            keys = combine_hashes(contexts, parents)
            yield NGrams(keys, contexts, parents, history_lengths >= length)
            # The last token is a boundary, so it wraps around to become the first text's context.
            contexts, parents = np.roll(keys, 1), keys


def count_ngrams(
    texts_df: DataFrame,
    depth: int,
    min_count: int,
    num_shards: int,
    bloom_filter: BloomFilter | None = None,
) -> DataFrame:
    """Count the n-grams of ``depth + 1`` tokens that occur at least ``min_count`` times.

    Returns the columns ``key``, ``context``, ``parent`` and ``count``. ``bloom_filter`` holds the
    frequent (n-1)-grams and is used for pruning: an n-gram can only be frequent if both its context
    and its parent are. Counts are pre-aggregated and shuffled as one packed row per chunk and shard.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, strings in iter_chunks(batches, "text", _CHUNK_BYTES):
            yield _count_chunk_ngrams(strings, depth, num_shards, bloom_filter)

    def merge_counts(partials: pa.Table) -> pa.Table:
        contexts, parents = (
            unpack_arrays(partials[name], np.uint64)[0] for name in NGrams._fields[1:3]
        )
        keys = combine_hashes(contexts, parents)
        unique_indices, counts = _sum_by_key(
            keys, unpack_arrays(partials["counts"], np.uint32)[0]
        )
        frequent_indices = unique_indices[counts >= min_count]
        columns = [
            values[frequent_indices].view(np.int64)
            for values in (keys, contexts, parents)
        ]
        names = ["key", "context", "parent", "count"]
        return pa.table([*columns, counts[counts >= min_count]], names)

    return (
        map_batches(
            texts_df,
            compute_partial_counts,
            "shard long, contexts binary, parents binary, counts binary",
        )
        .groupBy("shard")
        .applyInArrow(merge_counts, "key long, context long, parent long, count long")
    )


def _count_chunk_ngrams(
    texts: Strings, depth: int, num_shards: int, bloom_filter: BloomFilter | None
) -> pa.RecordBatch:
    keys, contexts, parents, is_candidate = next(
        islice(Tokens(texts).grams(depth), depth, None)
    )
    if bloom_filter:
        maybe_frequent = bloom_filter.may_hold(parents)
        is_candidate &= maybe_frequent & np.roll(maybe_frequent, 1)
    indices = np.flatnonzero(is_candidate)
    unique_indices, counts = _sum_by_key(keys[indices], np.ones(len(indices), np.uint8))
    indices = indices[unique_indices]
    bounds = shard_bounds(keys[indices], num_shards)
    columns = {
        "shard": np.arange(num_shards),
        "contexts": pack_arrays(contexts[indices], bounds),
        "parents": pack_arrays(parents[indices], bounds),
        "counts": pack_arrays(counts.astype(np.uint32), bounds),
    }
    return pa.record_batch(columns).filter(np.diff(bounds) > 0)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the total count for each distinct key, in key order."""
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return order[group_starts], np.add.reduceat(
        counts[order], group_starts, dtype=np.int64
    )
