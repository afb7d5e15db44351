"""Build each document's shingle set, sorted by ascending document frequency across the corpus.

Documents are hash-partitioned into blocks and shingles into shards, both of bounded size. Each block
sends partial shingle counts to the shards, which aggregate them into global frequencies. Each
shingle is therefore shuffled once per block, regardless of its frequency.
"""

from collections.abc import Callable
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logmill.llm.batches import pack_arrays, part_count, get_column_type, unpack_arrays
from logmill.llm.hashing import GOLDEN_GAMMA, mix64, shard_bounds, hash_words
from logmill.llm.strings import (
    Strings,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    sums,
)
from logmill.runtime.scratch import materialize, materialize_with_sums
from logmill.runtime.sizes import join_lookup_table

BLOCK_BYTES = 4 << 20
_BLOCKS_PER_SHARD = 4
# Per-row overhead added to the text size, so that blocks of empty texts are bounded too.
_ROW_BYTES = 32
# A token packs a shingle's log frequency above its leading hash bits, so tokens sort rarest first.
_HASH_BITS = 58
_MAX_LOG_FREQUENCY = 31


def build_shingle_sets(
    docs: DataFrame, width: int, percent: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return a unique ``member`` id and the shingle set ``size`` for each (``doc``, ``text``) row.

    ``shared`` lists the tokens that also occur in another document, rarest first. Unique tokens
    would sort before them and can never match, so they are only counted. ``fingerprint`` identifies
    the set. A document with too few shared tokens to reach the ``percent`` similarity threshold has
    no tokens and a null fingerprint.

    Rows with the same ``doc`` key hash to the same block. If a skewed key would overflow a block,
    only two representative rows are processed, which is enough to mark its shingles as shared.
    """
    row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES
    is_skewed = (count("*") > 2) & (F.sum(row_bytes) > block_bytes)
    key_stats, totals = materialize_with_sums(
        docs.groupBy("doc").agg(
            F.sum(row_bytes).alias("bytes"), is_skewed.alias("crowded")
        ),
        {name: col(name) for name in ("bytes", "crowded")},
    )

    def build_sets(df: DataFrame) -> DataFrame:
        return _build_sets_by_block(df, totals["bytes"], width, percent, block_bytes)

    if totals["crowded"]:
        sets = _build_sets_from_representatives(
            docs, materialize(key_stats.where("crowded").select("doc")), build_sets
        )
    else:
        sets = build_sets(docs)
    return materialize(sets.withColumn("member", monotonically_increasing_id()))


def _build_sets_from_representatives(
    docs: DataFrame,
    skewed_keys: DataFrame,
    build_sets: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build sets for all ``docs``, passing only two rows per skewed key to ``build_sets``."""
    skewed_docs = docs.join(skewed_keys, "doc", "left_semi")
    representatives = materialize(skewed_docs.distinct())
    reduced_docs = (
        docs.join(skewed_keys, "doc", "left_anti")
        .union(representatives)
        .union(representatives)
    )
    sets = materialize(build_sets(reduced_docs))
    skewed_sets = sets.join(skewed_keys, "doc", "left_semi").dropDuplicates(["doc"])
    expanded_sets = join_lookup_table(docs.select("doc"), skewed_sets, "doc", "inner")
    return sets.join(skewed_keys, "doc", "left_anti").unionByName(expanded_sets)


def _build_sets_by_block(
    docs: DataFrame, total_bytes: int, width: int, percent: int, block_bytes: int
) -> DataFrame:
    num_blocks = part_count(docs, total_bytes, block_bytes)
    num_shards = part_count(docs, total_bytes, block_bytes * _BLOCKS_PER_SHARD)
    schema = f"doc {get_column_type(docs, 'doc')}, size long, fingerprint binary, shared array<long>"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def group_by_block() -> GroupedData:
        block_id = pmod(xxhash64("doc"), lit(num_blocks))
        return (
            docs.select(block_id, "doc", "text")
            .toDF("block", "doc", "text")
            .groupBy("block")
        )

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_block_shingles(block, width, num_shards)

    def sort_shingles(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        return _sort_block_by_frequency(block, frequencies, width, percent).cast(
            arrow_schema
        )

    frequencies = (
        group_by_block()
        .applyInArrow(
            count_shingles, "block long, shard long, keys binary, counts binary"
        )
        .groupBy("shard")
        .applyInArrow(
            _compute_log_frequencies, "block long, shard long, rarities binary"
        )
    )
    return (
        group_by_block()
        .cogroup(frequencies.groupBy("block"))
        .applyInArrow(sort_shingles, schema)
    )


def _hash_shingles(texts: Strings, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``width``-word shingle hashes and per-text offsets. Shorter texts give one shingle."""
    word_hashes, offsets = hash_words(texts)
    word_counts = np.diff(offsets)
    # Zero-pad each text so that a short text still produces one full shingle.
    starts = offsets[:-1] + np.arange(len(texts)) * width
    padded = np.zeros(len(word_hashes) + (len(texts) + 1) * width, np.uint64)
    padded[concat_ranges(starts, word_counts)] = word_hashes
    hashes = np.zeros(len(padded) - width, np.uint64)
    for position in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[position : position + len(hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return mix64(hashes[concat_ranges(starts, shingle_counts)]), lengths_to_offsets(
        shingle_counts
    )


def _build_block_sets(
    block: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct shingle hashes, each text's set as indices into them, and offsets."""
    hashes, offsets = _hash_shingles(Strings.of(block["text"].combine_chunks()), width)
    distinct_hashes, indices = np.unique(hashes, return_inverse=True)
    entries = np.sort(offsets_to_parent_indices(offsets) << 32 | indices)
    entries = entries[np.diff(entries, prepend=-1) != 0]
    return (
        distinct_hashes,
        entries & 0xFFFFFFFF,
        np.searchsorted(entries, np.arange(len(offsets)) << 32),
    )


def _count_block_shingles(block: pa.Table, width: int, num_shards: int) -> pa.Table:
    """Count each shingle's document frequency within a block, returning one row per non-empty shard.

    Shingles have 32-bit keys within a shard, and counts saturate at 255. Collisions and saturation
    only affect the sort order, consistently across documents, and the join is exact under any order.
    """
    distinct_hashes, indices, _ = _build_block_sets(block, width)
    counts = np.minimum(np.bincount(indices, minlength=len(distinct_hashes)), 255)
    bounds = shard_bounds(distinct_hashes, num_shards)
    partial_counts = {
        "block": np.full(num_shards, block["block"][0].as_py()),
        "shard": np.arange(num_shards),
        "keys": pack_arrays(distinct_hashes.astype(np.uint32), bounds),
        "counts": pack_arrays(counts.astype(np.uint8), bounds),
    }
    return pa.table(partial_counts).filter(np.diff(bounds) > 0)


def _compute_log_frequencies(reports: pa.Table) -> pa.Table:
    """Sum the per-block counts and return ``ceil(log2(count))`` for each shingle (0 if unique)."""
    keys, offsets = unpack_arrays(reports["keys"], np.uint32)
    counts, _ = unpack_arrays(reports["counts"], np.uint8)
    order = np.argsort(keys)
    keys = keys[order]
    run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    totals = np.add.reduceat(counts[order], run_starts, dtype=np.float32)
    log_totals = np.minimum(np.ceil(np.log2(totals)), _MAX_LOG_FREQUENCY).astype(
        np.uint8
    )
    log_freqs = np.empty(len(keys), np.uint8)
    log_freqs[order] = np.repeat(log_totals, np.diff(run_starts, append=len(keys)))
    return reports.select(["block", "shard"]).append_column(
        "rarities", pack_arrays(log_freqs, offsets)
    )


def _sort_block_by_frequency(
    block: pa.Table, frequencies: pa.Table, width: int, percent: int
) -> pa.Table:
    distinct_hashes, indices, offsets = _build_block_sets(block, width)
    log_freqs = unpack_arrays(frequencies.sort_by("shard")["rarities"], np.uint8)[0][
        indices
    ]
    sizes = np.diff(offsets)
    shared_counts = sums(log_freqs > 0, offsets)
    shared_counts[100 * shared_counts < percent * sizes] = 0
    tokens = [np.zeros(0, np.uint64)]
    fingerprints = [None] * len(sizes)
    for row in np.flatnonzero(shared_counts):
        row_slice = slice(offsets[row], offsets[row + 1])
        hashes = distinct_hashes[indices[row_slice]]
        row_tokens = log_freqs[row_slice].astype(np.uint64) << _HASH_BITS | hashes >> (
            64 - _HASH_BITS
        )
        tokens.append(np.sort(row_tokens)[-shared_counts[row] :])
        fingerprints[row] = blake2b(hashes.tobytes(), digest_size=16).digest()
    return pa.table(
        {
            "doc": block["doc"],
            "size": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "shared": to_list_array(
                np.concatenate(tokens).view(np.int64), lengths_to_offsets(shared_counts)
            ),
        }
    )
