"""Split texts into overlapping segments so that identical windows get the same anchor.

A window's anchor is the start of its minimizer: the n-gram whose leading bytes have the lowest
hash. This depends only on the window's bytes (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
A segment is a maximal run of windows with the same anchor, so each window of a text belongs to
exactly one segment.
"""

from typing import NamedTuple

import numpy as np

from logmill.llm.hashing import GOLDEN_GAMMA, LOW_BYTE_MASKS, read_uint64_lanes
from logmill.llm.strings import Strings

_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Segments(NamedTuple):
    """Each segment's text index and its start, anchor and end offsets in the texts' byte buffer."""

    texts: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray
    ends: np.ndarray


def split_into_segments(texts: Strings, window: int, ngram_size: int) -> Segments:
    """Return the segments of all texts that are at least ``window`` bytes long."""
    changes, anchors = _find_anchor_changes(texts.data, window, ngram_size)
    text_starts = texts.offsets[:-1]
    start_limits = texts.offsets[1:] - window + 1
    has_window = text_starts < start_limits
    bounds = np.union1d(
        changes, np.concatenate([text_starts[has_window], start_limits[has_window]])
    )
    text_indices = np.searchsorted(texts.offsets, bounds[:-1], "right") - 1
    in_text = bounds[:-1] < start_limits[text_indices]
    starts = bounds[:-1][in_text]
    anchors = anchors[np.searchsorted(changes, starts, "right") - 1]
    return Segments(
        text_indices[in_text], starts, anchors, bounds[1:][in_text] + window - 1
    )


def _find_anchor_changes(
    data: np.ndarray, window: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchors of windows whose anchor differs from the previous window's."""
    lanes = read_uint64_lanes(data)
    num_ngrams = window - ngram_size + 1
    num_windows = len(data) - window + 1
    changes = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    prev_anchor = -1
    for first in range(0, num_windows, _WINDOWS_PER_BATCH):
        stop = min(first + _WINDOWS_PER_BATCH, num_windows) + num_ngrams - 1
        ranks = (
            (lanes[first:stop] & LOW_BYTE_MASKS[min(ngram_size, 8)]) * GOLDEN_GAMMA
        ) & ~_POSITION_MASK
        ranks |= np.arange(first, stop, dtype=np.uint64)
        batch_anchors = (_sliding_minimum(ranks, num_ngrams) & _POSITION_MASK).view(
            np.int64
        )
        change_indices = np.flatnonzero(np.diff(batch_anchors, prepend=prev_anchor))
        changes.append(first + change_indices)
        anchors.append(batch_anchors[change_indices])
        prev_anchor = batch_anchors[-1]
    return np.concatenate(changes), np.concatenate(anchors)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
