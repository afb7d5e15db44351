"""Segmentation lattices for batches of words, scored with the forward algorithm."""

import string
from math import exp, log1p

import numpy as np

from logmill.llm.strings import Strings, byte_set, lengths_to_offsets, concat_ranges
from logmill.llm.vocabulary import Trie, concat_with_stop_symbols

# Probabilities of words up to this many bytes cannot underflow, so they are summed in linear space.
SHORT_WORD_LENGTH = 32
_WORD_BYTE_SET = byte_set([*string.ascii_letters.encode(), *range(0x80, 0x100)])


def extract_distinct_words(
    trie: Trie, texts: Strings
) -> tuple[Strings, np.ndarray, np.ndarray]:
    """Return the distinct words, each occurrence's index into them, and per-text offsets.

    Words are lower-cased and prefixed with a space to match the vocabulary. ASCII characters other
    than letters are delimiters. Long words, such as sentences in scripts without spaces, are split
    with ``split_long_words``.
    """
    starts, ends = texts.runs(_WORD_BYTE_SET)
    distinct, word_indices = texts.cut(starts, ends).distinct()
    prefixed = np.insert(distinct.data, distinct.offsets[:-1], ord(" "))
    data = np.frombuffer(
        prefixed.tobytes().decode(errors="replace").lower().encode(), np.uint8
    )
    words = Strings(data, np.append(np.flatnonzero(data == ord(" ")), len(data)))
    text_offsets = texts.group(starts)
    if words.lengths.max(initial=0) <= SHORT_WORD_LENGTH:
        return words, word_indices, text_offsets
    parts, word_offsets = split_long_words(trie, words)
    parts, part_indices = parts.distinct()
    part_counts = np.diff(word_offsets)[word_indices]
    return (
        parts,
        part_indices[concat_ranges(word_offsets[word_indices], part_counts)],
        lengths_to_offsets(part_counts)[text_offsets],
    )


def split_long_words(trie: Trie, words: Strings) -> tuple[Strings, np.ndarray]:
    """Split long words at positions that no piece spans. Return the parts and per-word offsets.

    Every segmentation has a boundary at these positions, so a word's probability is the product of
    its parts' probabilities.
    """
    symbols, starts = concat_with_stop_symbols(words)
    is_long = words.lengths > SHORT_WORD_LENGTH
    positions = concat_ranges(starts[is_long], words.lengths[is_long])
    # For each position, find the furthest end of any piece that starts before it.
    match_ends = np.zeros(len(symbols), np.int64)
    for match_starts, length, _ in trie.matches(symbols, positions):
        match_ends[match_starts + 1] = match_starts + length
    is_boundary = np.maximum.accumulate(match_ends)[positions] <= positions
    byte_offsets = concat_ranges(words.offsets[:-1][is_long], words.lengths[is_long])
    split_offsets = np.union1d(words.offsets, byte_offsets[is_boundary])
    return Strings(words.data, split_offsets), split_offsets.searchsorted(words.offsets)


class Lattice:
    """Segmentation lattice for a batch of words, with one arc per occurrence of a piece.

    Arcs of short words are grouped into steps by their offset in the word. No two arcs in a step
    share a position, so each step is vectorised across words. Arcs of long words are processed
    sequentially.
    """

    def __init__(self, trie: Trie, words: Strings):
        symbols, self.starts = concat_with_stop_symbols(words)
        lengths = words.lengths
        self.positions = len(symbols)
        self.ends = self.starts + lengths
        self.short = lengths <= SHORT_WORD_LENGTH
        self.long = lengths > SHORT_WORD_LENGTH
        self.steps = [
            step
            for offset in range(lengths[self.short].max(initial=0))
            for step in trie.matches(
                symbols, self.starts[self.short & (lengths > offset)] + offset
            )
        ]
        matches = trie.matches(
            symbols, concat_ranges(self.starts[self.long], lengths[self.long])
        )
        arcs_by_length = (
            np.array([starts, starts + length, piece_ids], np.int32)
            for starts, length, piece_ids in matches
        )
        arcs = np.hstack([np.zeros((3, 0), np.int32), *arcs_by_length])
        self.long_arcs = arcs[:, arcs[0].argsort(kind="stable")]

    def log_probabilities(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log probability, given the piece probabilities."""
        log_probs = np.empty(len(self.ends))
        log_probs[self.short] = np.log(
            self._forward(probabilities)[self.ends[self.short]]
        )
        if self.long.any():
            log_probs[self.long] = self._log_forward(probabilities)[
                self.ends[self.long]
            ]
        return log_probs

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts over all segmentations using forward-backward."""
        forward = self._forward(probabilities)
        backward = np.zeros(self.positions)
        ends = self.ends[self.short]
        backward[ends] = word_counts[self.short] / forward[ends]
        counts = np.zeros(len(probabilities))
        for starts, length, piece_ids in reversed(self.steps):
            arc_backward = backward[starts + length] * probabilities[piece_ids]
            backward[starts] += arc_backward
            np.add.at(counts, piece_ids, forward[starts] * arc_backward)
        if self.long.any():
            counts += self._long_counts(probabilities, word_counts[self.long])
        return counts

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the total probability of all paths from the word's start to each position."""
        forward = np.zeros(self.positions)
        forward[self.starts] = 1
        for starts, length, piece_ids in self.steps:
            forward[length:][starts] += forward[starts] * probabilities[piece_ids]
        return forward

    def _log_forward(self, probabilities: np.ndarray) -> np.ndarray:
        sources, targets, piece_ids = self.long_arcs
        forward = np.full(self.positions, -np.inf)
        forward[self.starts] = 0
        _accumulate_log_probs(
            forward, sources, targets, np.log(probabilities[piece_ids])
        )
        return forward

    def _long_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        sources, targets, piece_ids = self.long_arcs[:, ::-1]
        weights = np.log(probabilities[piece_ids])
        ends = self.ends[self.long]
        forward = self._log_forward(probabilities)
        backward = np.full(self.positions, -np.inf)
        backward[ends] = np.log(word_counts) - forward[ends]
        _accumulate_log_probs(backward, targets, sources, weights)
        arc_counts = np.exp(forward[sources] + weights + backward[targets])
        return np.bincount(piece_ids, arc_counts, len(probabilities))


def _accumulate_log_probs(
    log_probs: np.ndarray, sources: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> None:
    """Add each arc's contribution to its target in place, in the given order, using log-sum-exp."""
    totals = log_probs.data
    for source, target, weight in zip(
        sources.data, targets.data, weights.data, strict=True
    ):
        new, old = totals[source] + weight, totals[target]
        totals[target] = (
            new + log1p(exp(old - new)) if new > old else old + log1p(exp(new - old))
        )
