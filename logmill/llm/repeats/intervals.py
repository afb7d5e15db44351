"""Find maximal repeats in the longest common prefix (LCP) interval tree of a suffix array.

Suffixes that share a prefix form an interval of the suffix array, and their LCP cannot be extended
to the right. It is a maximal repeat if the bytes preceding its occurrences also differ
(Abouelhoda, Kurtz and Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays", 2004).
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Sentinel for a preceding byte that differs between suffixes or does not exist.
LEFT_DIVERSE = -1


class Segment(NamedTuple):
    """A distinct text segment with its anchor offset and occurrence count.

    ``owner`` is set only if all occurrences have the same owner.
    """

    text: bytes
    anchor: int
    copies: int
    owner: int | None = None


class Repeats(NamedTuple):
    """The maximal repeats that start ``back`` bytes before the anchor.

    ``suffixes`` holds segment indices, sorted by the suffix starting at that offset. Each group is
    a repeat's length and the bounds of the slice of ``suffixes`` that holds all its occurrences.
    Nested groups precede the groups that enclose them.
    """

    back: int
    suffixes: list[int]
    groups: list[tuple[int, int, int]]


class SuffixRun(NamedTuple):
    """Adjacent suffixes treated as one, with their preceding byte and LCP with the next suffix."""

    first: int
    stop: int
    before: int
    common: int


def iter_maximal_intervals(
    suffixes: Iterable[tuple[int, int, int]], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Scan sorted suffixes with a stack, yielding ``(length, first, stop)`` per maximal repeat.

    Each entry holds the suffix's preceding byte, its LCP length with the next suffix (-1 for the
    last), and its own length if it represents several identical suffixes (otherwise -1).
    """
    stack = [[-1, 0, LEFT_DIVERSE]]
    for index, (prev_byte, lcp, duplicate_length) in enumerate(suffixes):
        if duplicate_length > lcp and duplicate_length > stack[-1][0]:
            stack.append([duplicate_length, index, prev_byte])
        first = index
        while stack[-1][0] > lcp:
            length, first, interval_prev_byte = stack.pop()
            if interval_prev_byte != prev_byte:
                prev_byte = LEFT_DIVERSE
            if prev_byte == LEFT_DIVERSE and length >= min_length:
                yield length, first, index + 1
        if stack[-1][0] < lcp:
            stack.append([lcp, first, prev_byte])
        elif stack[-1][2] != prev_byte:
            stack[-1][2] = LEFT_DIVERSE


def scan_slice(
    suffixes: Sequence[tuple[int, int, int]],
    offset: int,
    prev_lcp: int,
    min_length: int,
) -> tuple[list[tuple[int, int, int]], list[SuffixRun]]:
    """Return the maximal intervals contained in a suffix array slice, and the slice's runs.

    The slice starts at index ``offset`` and shares ``prev_lcp`` bytes with the preceding suffix. An
    interval that crosses a slice boundary can end inside the slice only where the LCP reaches a new
    minimum, scanning from that boundary. ``scan_runs`` therefore needs only the runs between those
    positions.
    """
    lcps = [prev_lcp, *(lcp for _, lcp, _ in suffixes)]

    def iter_new_minima(indices: Iterable[int]) -> Iterator[int]:
        min_lcp = math.inf
        for index in indices:
            if lcps[index] < min_lcp:
                min_lcp = lcps[index]
                yield index

    indices = range(len(lcps))
    intervals, runs = [], []
    for first, stop in pairwise(
        sorted({*iter_new_minima(indices), *iter_new_minima(reversed(indices))})
    ):
        entries, run_start = suffixes[first:stop], offset + first
        inner = iter_maximal_intervals(
            entries, max(min_length, lcps[first] + 1, lcps[stop] + 1)
        )
        intervals += (
            (length, run_start + low, run_start + high) for length, low, high in inner
        )
        prev_byte, *other_bytes = {prev_byte for prev_byte, _, _ in entries}
        runs.append(
            SuffixRun(
                run_start,
                offset + stop,
                LEFT_DIVERSE if other_bytes else prev_byte,
                lcps[stop],
            )
        )
    return intervals, runs


def scan_runs(
    runs: Sequence[SuffixRun], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the maximal intervals ``scan_slice`` left open, given all slices' runs in order."""
    suffixes = ((run.before, run.common, -1) for run in runs)
    for length, first, stop in iter_maximal_intervals(suffixes, min_length):
        yield length, runs[first].first, runs[stop - 1].stop


def find_bucket_repeats(
    segments: Sequence[Segment], min_length: int
) -> Iterator[Repeats]:
    """Yield repeats of at least ``min_length`` bytes that are maximal within a bucket's segments.

    Identical windows align at their anchors, so a repeat can start only where the texts before the
    anchors diverge. Those offsets correspond to the LCP intervals of the reversed left contexts,
    and only suffixes starting there are added to a suffix array. These suffixes match up to the
    anchor, so a single sort by right context orders them all.
    """
    if len(segments) == 1:
        text, anchor, copies, _ = segments[0]
        if copies > 1 and len(text) >= min_length:
            yield Repeats(anchor, [0], [(len(text), 0, 1)])
        return
    right = [segment.text[segment.anchor :] for segment in segments]
    left = [segment.text[: segment.anchor][::-1] for segment in segments]
    right_lcp = _build_lcp_lookup(right)
    left_lcp = _build_lcp_lookup(left)
    indices = range(len(segments))
    rank = {
        index: pos for pos, index in enumerate(sorted(indices, key=right.__getitem__))
    }
    left_order = sorted(indices, key=left.__getitem__)
    has_duplicates = [segment.copies > 1 for segment in segments]

    left_entries = zip(
        [LEFT_DIVERSE] * len(segments),
        [*map(left_lcp, left_order, left_order[1:]), -1],
        [len(left[index]) if has_duplicates[index] else -1 for index in left_order],
        strict=True,
    )
    for lookback, first, stop in iter_maximal_intervals(left_entries, 0):
        suffixes = [
            i for i in left_order[first:stop] if lookback + len(right[i]) >= min_length
        ]
        suffixes.sort(key=rank.__getitem__)
        suffix_entries = zip(
            [
                left[i][lookback] if lookback < len(left[i]) else LEFT_DIVERSE
                for i in suffixes
            ],
            [*(lookback + lcp for lcp in map(right_lcp, suffixes, suffixes[1:])), -1],
            [lookback + len(right[i]) if has_duplicates[i] else -1 for i in suffixes],
            strict=False,
        )
        if groups := list(iter_maximal_intervals(suffix_entries, min_length)):
            yield Repeats(lookback, suffixes, groups)


def common_prefix(one: bytes, other: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    return _build_lcp_lookup([one, other])(0, 1)


def _build_lcp_lookup(strings: Sequence[bytes]) -> Callable[[int, int], int]:
    """Build a function that returns the LCP length of two strings, given their indices."""
    lengths = [len(string) for string in strings]
    width = max(lengths)
    values = [int.from_bytes(string.ljust(width, b"\0")) for string in strings]

    def compute_lcp(one: int, other: int) -> int:
        tail_length = ((values[one] ^ values[other]).bit_length() + 7) // 8
        return min(width - tail_length, lengths[one], lengths[other])

    return compute_lcp
