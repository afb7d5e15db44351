"""Bin packing over a length histogram, using large-item matching and best-fit decreasing.

A bin holds at most two items larger than a third of its capacity, so these are paired first: the
longest item is matched with the longest one that still fits. Smaller items are then placed, longest
first, in the bin with the least free space that fits them. Items of equal length are interchangeable,
as are bins with equal free space, so placements are made in bulk. The running time depends only on
the capacity, and the result is the same as placing every item individually.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class PlacementRun(NamedTuple):
    """A run of equal-length ``items``, starting at ``first_rank``, spread over consecutive bins.

    Starting at ``first_bin``, each bin holds ``per_bin`` items, the first at ``first_offset``.
    """

    length: int
    first_rank: int
    items: int
    first_bin: int
    per_bin: int
    first_offset: int


class _Bins(NamedTuple):
    """A range of consecutive bins with the same remaining capacity."""

    gap: int
    first: int
    count: int

    def split(self, count: int) -> tuple["_Bins", "_Bins"]:
        return self._replace(count=count), _Bins(
            self.gap, self.first + count, self.count - count
        )


def plan_best_fit_layout(
    counts: Mapping[int, int], capacity: int
) -> list[PlacementRun]:
    """Return placement runs for ``counts[length]`` items of each length. Bins are numbered from 0.

    Ties on remaining capacity go to the lowest-numbered bin.
    """
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"every length must be between 1 and the capacity, {capacity}")
    layout = _BinLayout(counts, capacity)
    layout.match([length for length in sorted(counts) if 3 * length > capacity])
    for length in sorted(counts, reverse=True):
        layout.best_fit(length)
    return layout.runs


class _BinLayout:
    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.runs: list[PlacementRun] = []
        self._counts = counts
        self._left = Counter(counts)
        self._capacity = capacity
        self._by_gap: list[_Bins] = []
        self._opened = 0

    def match(self, sorted_lengths: list[int]) -> None:
        """Assign each large item to a bin, paired with the longest other large item that fits."""
        while sorted_lengths:
            longest = sorted_lengths[-1]
            candidates = sorted_lengths[
                : bisect_right(sorted_lengths, self._capacity - longest)
            ]
            if candidates[-1:] == [longest] and self._left[longest] == 1:
                candidates.pop()
            bin_contents = Counter([longest, *candidates[-1:]])
            bins = self._open(
                min(
                    self._left[length] // per_bin
                    for length, per_bin in bin_contents.items()
                )
            )
            for length, per_bin in bin_contents.items():
                bins = self._fill(bins, length, per_bin)
                if not self._left[length]:
                    sorted_lengths.remove(length)
            self._keep(bins)

    def best_fit(self, length: int) -> None:
        """Place the remaining items of ``length``. A bin stays the best fit until no more fit."""
        while remaining := self._left[length]:
            best_index = bisect_left(self._by_gap, (length,))
            if best_index < len(self._by_gap):
                bins = self._by_gap.pop(best_index)
            else:
                bins = self._open(max(remaining // (self._capacity // length), 1))
            per_bin = min(bins.gap // length, remaining)
            selected_bins, unused_bins = bins.split(
                min(bins.count, remaining // per_bin)
            )
            self._keep(self._fill(selected_bins, length, per_bin))
            self._keep(unused_bins)

    def _open(self, count: int) -> _Bins:
        self._opened += count
        return _Bins(self._capacity, self._opened - count, count)

    def _fill(self, bins: _Bins, length: int, per_bin: int) -> _Bins:
        first_rank = self._counts[length] - self._left[length]
        num_items = bins.count * per_bin
        self.runs.append(
            PlacementRun(
                length,
                first_rank,
                num_items,
                bins.first,
                per_bin,
                self._capacity - bins.gap,
            )
        )
        self._left[length] -= num_items
        return bins._replace(gap=bins.gap - per_bin * length)

    def _keep(self, bins: _Bins) -> None:
        if bins.count and bins.gap:
            insort(self._by_gap, bins)
