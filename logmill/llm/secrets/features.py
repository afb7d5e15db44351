"""Tokenization and feature extraction for the tagger: token shape, context and document type.

A token is a run of ASCII letters and digits, a run of non-ASCII characters, or a single symbol. A
*value* is a maximal run of tokens that could form one credential, and a *chain* is a
whitespace-delimited sequence of tokens.
"""

import string
from typing import NamedTuple

import numpy as np

from logmill.llm.hashing import GOLDEN_GAMMA, LOW_BYTE_MASKS, read_uint64_lanes
from logmill.llm.strings import ASCII_SPACE, Strings, byte_set, sums

# Each feature type is hashed into a table with 2 ** TABLE_BITS buckets.
TABLE_BITS = 16

_LOWER, _UPPER, _DIGIT, _BEYOND_HEX, _NON_ASCII, _SIGN = (1 << bit for bit in range(6))
_CHAR_CLASS_FLAGS = (
    _LOWER * byte_set(string.ascii_lowercase.encode())
    + _UPPER * byte_set(string.ascii_uppercase.encode())
    + _DIGIT * byte_set(string.digits.encode())
    + _BEYOND_HEX
    * byte_set(set(string.ascii_letters.encode()) - set(string.hexdigits.encode()))
    + _NON_ASCII * byte_set(range(0x80, 0x100))
).astype(np.uint8)
_CHAR_CLASS_FLAGS[(_CHAR_CLASS_FLAGS == 0) & ~ASCII_SPACE] = _SIGN
_VALUE_BYTES = byte_set((string.ascii_letters + string.digits + "+/_.-").encode())
_ASSIGNMENT_BYTES = byte_set(b":=")
# Buckets for lengths, character class transition counts and per-document symbol ratios.
_LENGTH_BUCKETS = np.searchsorted([2, 4, 8, 12, 16, 20, 32, 48], np.arange(64), "right")
_TRANSITION_BUCKETS = np.searchsorted([1, 2, 3, 5, 8, 14], np.arange(64), "right")
_SYMBOL_RATIO_THRESHOLDS = [0.2, 0.4]
_ASSIGNMENT_RATIO_THRESHOLD = 0.02
# Shape bit layout, low to high: character class flags, transition bucket, length bucket.
_CHANGE_SHIFT, _LENGTH_SHIFT = 6, 9


class Tokens(NamedTuple):
    """Token byte spans, offsets by text and chain, and one row of hash buckets per feature type."""

    starts: np.ndarray
    ends: np.ndarray
    by_text: np.ndarray
    by_chain: np.ndarray
    features: np.ndarray


def tokenize(texts: Strings) -> Tokens:
    """Tokenize all texts and extract token features. Features never cross text boundaries."""
    flags = _CHAR_CLASS_FLAGS.take(texts.data)
    starts, ends = _token_spans(texts, flags)
    text_offsets = texts.group(starts)
    token_indices = np.arange(len(starts))
    text_starts = np.repeat(text_offsets[:-1], np.diff(text_offsets))
    is_text_start = token_indices == text_starts

    def lag(values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * ~is_text_start

    def lead(values: np.ndarray) -> np.ndarray:
        return np.roll(values * ~is_text_start, -1)

    first_bytes = texts.data[starts]
    adjoins_prev = (lag(ends) == starts) & ~is_text_start
    char_classes = np.bitwise_or.reduceat(flags, starts).astype(np.int64)
    lengths = ends - starts
    transitions = _count_class_transitions(flags, starts, ends)
    lanes = read_uint64_lanes(np.frombuffer(texts.data.tobytes().lower(), np.uint8))
    # Hash each word's last eight bytes, since the suffix is the informative part of names like dbPassword.
    suffix_lengths = np.minimum(lengths, 8)
    word_hashes = (
        (lanes[ends - suffix_lengths] & LOW_BYTE_MASKS[suffix_lengths]) * GOLDEN_GAMMA
        >> 24
    ).view(np.int64)
    is_symbol = char_classes == _SIGN
    shapes = np.where(
        is_symbol,
        -1 - first_bytes.astype(np.int64),
        _encode_token_shapes(char_classes, lengths, transitions),
    )

    in_value = _VALUE_BYTES[first_bytes]
    is_value_start = ~(adjoins_prev & in_value & lag(in_value))
    value_starts = np.flatnonzero(is_value_start)
    value_ids = np.cumsum(is_value_start) - 1
    value_shapes = _encode_token_shapes(
        np.bitwise_or.reduceat(char_classes * ~is_symbol, value_starts),
        np.add.reduceat(lengths, value_starts),
        np.add.reduceat(transitions, value_starts),
    )[value_ids]
    # Identifiers consist of several short words, while credentials have a long run of mixed characters.
    longest_token_shapes = np.maximum.reduceat(shapes, value_starts)[value_ids]
    prefixes = (
        lanes[starts[value_starts]]
        & LOW_BYTE_MASKS[np.minimum(lengths[value_starts], 3)]
    ).view(np.int64)
    # A value's cue encodes the preceding word and whether ":" or "=" appears between the two.
    cue_indices = np.append(
        -1, np.maximum.accumulate(np.where(is_symbol, -1, token_indices))
    )[value_starts]
    assignment_cumsum = np.append(0, np.cumsum(_ASSIGNMENT_BYTES[first_bytes]))
    has_cue = cue_indices >= text_starts[value_starts]
    is_assigned = has_cue & (
        assignment_cumsum[value_starts] > assignment_cumsum[cue_indices + 1]
    )
    cues = (2 * word_hashes[cue_indices] * has_cue + is_assigned)[value_ids]

    token_counts = np.maximum(np.diff(text_offsets), 1)
    symbol_buckets = np.searchsorted(
        _SYMBOL_RATIO_THRESHOLDS, sums(is_symbol, text_offsets) / token_counts
    )
    is_config_like = (
        np.diff(assignment_cumsum[text_offsets])
        > _ASSIGNMENT_RATIO_THRESHOLD * token_counts
    )
    doc_types = np.repeat(2 * symbol_buckets + is_config_like, np.diff(text_offsets))

    left_context = 2 * lag(word_hashes) + adjoins_prev
    columns = [
        4 * shapes + 2 * adjoins_prev + lead(adjoins_prev),
        2 * value_shapes + is_value_start,
        2 * value_shapes + is_assigned[value_ids],
        8 * value_shapes + doc_types,
        longest_token_shapes,
        # Drop the length so the model generalises to values of unseen lengths.
        2 * (value_shapes % (1 << _LENGTH_SHIFT)) + (lag(word_hashes) == word_hashes),
        prefixes[value_ids] * (value_shapes >> _LENGTH_SHIFT >= _LENGTH_BUCKETS[16]),
        cues,
        left_context,
        left_context[value_starts][value_ids],
        lag(lag(word_hashes)),
        2 * lead(word_hashes) + lead(adjoins_prev),
    ]
    features = np.empty((len(columns), len(starts)), np.uint16)
    for row, column in zip(features, columns, strict=True):
        row[:] = column.view(np.uint64) * GOLDEN_GAMMA >> (64 - TABLE_BITS)
    return Tokens(
        starts,
        ends,
        text_offsets,
        np.append(np.flatnonzero(~adjoins_prev), len(starts)),
        features,
    )


def _token_spans(texts: Strings, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    alphanumeric = flags & (_LOWER | _UPPER | _DIGIT) > 0
    continues_token = np.zeros(len(flags) + 1, bool)
    continues_token[1:-1] = alphanumeric[1:] & alphanumeric[:-1] | (
        flags[1:] & flags[:-1] == _NON_ASCII
    )
    continues_token[texts.offsets] = False
    in_token = flags > 0
    return (
        np.flatnonzero(in_token & ~continues_token[:-1]),
        np.flatnonzero(in_token & ~continues_token[1:]) + 1,
    )


def _count_class_transitions(
    flags: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the transitions between lowercase, uppercase and digits within each token."""
    char_classes = flags & (_LOWER | _UPPER | _DIGIT)
    positions = np.flatnonzero(
        (char_classes[1:] != char_classes[:-1])
        & (char_classes[1:] > 0)
        & (char_classes[:-1] > 0)
    )
    token_indices = np.searchsorted(starts, positions, "right") - 1
    return np.bincount(
        token_indices[positions + 1 < ends[token_indices]], minlength=len(starts)
    )


def _encode_token_shapes(
    char_classes: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    buckets = _LENGTH_BUCKETS.take(lengths, mode="clip"), _TRANSITION_BUCKETS.take(
        transitions, mode="clip"
    )
    return buckets[0] << _LENGTH_SHIFT | buckets[1] << _CHANGE_SHIFT | char_classes
