"""Language-agnostic statistics that distinguish prose from low-quality text."""

import string

import numpy as np

from logmill.llm.hashing import combine_hashes, hash_spans, hash_words
from logmill.llm.strings import (
    ASCII_SPACE,
    Strings,
    byte_set,
    offsets_to_parent_indices,
    sums,
)

_BYTE_CLASSES = {
    "lower_case": byte_set(string.ascii_lowercase.encode()),
    "upper_case": byte_set(string.ascii_uppercase.encode()),
    "digits": byte_set(string.digits.encode()),
    "white_space": ASCII_SPACE,
    "pauses": byte_set(b".,;:"),
    "exclamations": byte_set(b"!?"),
    "symbols": byte_set(set(string.punctuation.encode()) - set(b".,;:!?'\"()-")),
    "non_ascii": byte_set(range(0x80, 0x100)),
}
_NON_NEWLINE_BYTES = ~byte_set(b"\r\n")
_SENTENCE_ENDS = byte_set(b".!?\"'")

# Sizes are log-transformed and ratios are square-root-transformed to stabilise their variance.
SIZE_STATISTICS = ("words", "word_length", "line_length")
RATIO_STATISTICS = (
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "repeated_words",
    "repeated_word_pairs",
    "repeated_lines",
    "repeated_line_bytes",
    "finished_lines",
)
STATISTIC_NAMES = (*SIZE_STATISTICS, *RATIO_STATISTICS)


def compute_text_statistics(texts: Strings) -> np.ndarray:
    """Return one row per text, with columns in ``STATISTIC_NAMES`` order (all 0 for empty text)."""
    word_starts, word_ends = texts.runs(~ASCII_SPACE)
    word_hashes, word_offsets = hash_words(texts)
    word_lengths = word_ends - word_starts
    prev_hashes = np.roll(word_hashes, 1)
    prev_hashes[word_offsets[word_offsets < len(word_hashes)]] = 0
    line_starts, line_ends = texts.runs(_NON_NEWLINE_BYTES)
    line_offsets = texts.group(line_starts)
    line_lengths = line_ends - line_starts
    is_duplicate_line = _flag_duplicates(
        hash_spans(texts.data, line_starts, line_ends), line_offsets
    )
    text_byte_keys = offsets_to_parent_indices(texts.offsets) << 8 | texts.data
    byte_counts = np.bincount(text_byte_keys, minlength=256 * len(texts))
    n_bytes = np.maximum(texts.lengths, 1)

    values = {
        "words": np.diff(word_offsets),
        "word_length": _mean_per_list(word_lengths, word_offsets),
        "line_length": _mean_per_list(line_lengths, line_offsets),
        **{
            name: byte_counts.reshape(-1, 256) @ mask / n_bytes
            for name, mask in _BYTE_CLASSES.items()
        },
        "short_words": _mean_per_list(word_lengths <= 3, word_offsets),
        "long_words": _mean_per_list(word_lengths > 20, word_offsets),
        "repeated_words": _mean_per_list(
            _flag_duplicates(word_hashes, word_offsets), word_offsets
        ),
        "repeated_word_pairs": _mean_per_list(
            _flag_duplicates(combine_hashes(prev_hashes, word_hashes), word_offsets),
            word_offsets,
        ),
        "repeated_lines": _mean_per_list(is_duplicate_line, line_offsets),
        "repeated_line_bytes": sums(is_duplicate_line * line_lengths, line_offsets)
        / n_bytes,
        "finished_lines": _mean_per_list(
            _SENTENCE_ENDS[texts.data[line_ends - 1]], line_offsets
        ),
    }
    columns = [np.log1p(values[name]) for name in SIZE_STATISTICS] + [
        values[name] ** 0.5 for name in RATIO_STATISTICS
    ]
    return np.column_stack(columns)


def _mean_per_list(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return sums(values, offsets) / np.maximum(np.diff(offsets), 1)


def _flag_duplicates(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag all but one occurrence of each hash within each list."""
    keys = combine_hashes(offsets_to_parent_indices(offsets).view(np.uint64), hashes)
    order = np.argsort(keys)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[1:]] = np.diff(keys[order]) == 0
    return is_duplicate
