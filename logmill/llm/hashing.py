"""Deterministic, platform-independent 64-bit hashes of words, n-grams and byte spans."""

import numpy as np

from logmill.llm.strings import ASCII_SPACE, Strings, lengths_to_offsets, chunk_by_size

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LANES_PER_BATCH = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one. The result depends on their order."""
    return mix64(first * GOLDEN_GAMMA + second)


def read_uint64_lanes(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span of ``data``. Spans must be non-empty."""
    lanes = read_uint64_lanes(data)
    lengths = ends - starts
    lane_counts = (lengths + 7) >> 3
    hashes = lengths.astype(np.uint64)
    for chunk in chunk_by_size(lane_counts, _LANES_PER_BATCH):
        offsets = lengths_to_offsets(lane_counts[chunk])
        byte_pos = 8 * (
            np.arange(offsets[-1]) - np.repeat(offsets[:-1], lane_counts[chunk])
        )
        values = lanes[np.repeat(starts[chunk], lane_counts[chunk]) + byte_pos]
        values[offsets[1:] - 1] &= LOW_BYTE_MASKS[((lengths[chunk] - 1) & 7) + 1]
        hashes[chunk] += np.add.reduceat(
            combine_hashes(byte_pos.view(np.uint64) + 1, values), offsets[:-1]
        )
    return mix64(hashes)


def hash_words(texts: Strings) -> tuple[np.ndarray, np.ndarray]:
    """Return one hash per word, with per-text offsets.

    Words are split on ASCII whitespace, and only the letters A to Z are lowercased.
    """
    starts, ends = texts.runs(~ASCII_SPACE)
    lowercased = np.frombuffer(texts.data.tobytes().lower(), np.uint8)
    return hash_spans(lowercased, starts, ends), texts.group(starts)


def shard_bounds(sorted_hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Return offsets that partition sorted hashes into ``num_shards`` equal hash-space ranges."""
    lower_bounds = np.arange(num_shards, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // num_shards
    )
    return np.append(np.searchsorted(sorted_hashes, lower_bounds), len(sorted_hashes))
