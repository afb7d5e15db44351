"""Byte strings stored as flat NumPy arrays, so tasks can process words without Python loops."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def byte_set(members: Iterable[int]) -> np.ndarray:
    """Build a boolean lookup table that marks the byte values in ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


ASCII_SPACE = byte_set(b" \t\n\v\f\r")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in a flattened array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list delimited by ``offsets``. Empty lists sum to zero."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices that exceed ``target_size`` by at most one item."""
    chunk_ids = lengths_to_offsets(sizes)[:-1] // target_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Strings:
    """Byte strings in a contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | list) -> "Strings":
        """Create from string or binary values. Nulls become empty strings."""
        array = (
            values
            if isinstance(values, pa.Array)
            else pa.array(values, pa.large_binary())
        )
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        data = self.data.tobytes()
        return (data[start:end] for start, end in pairwise(self.offsets.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        """The length of each string in bytes."""
        return np.diff(self.offsets)

    def texts(self) -> list[str]:
        """Decode the strings as UTF-8, replacing invalid bytes with U+FFFD."""
        return [string.decode(errors="replace") for string in self]

    def arrow(self) -> pa.Array:
        """Return the strings as a zero-copy Arrow array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def take(self, indices: np.ndarray) -> "Strings":
        """Select the strings at the given indices."""
        return Strings.of(self.arrow().take(indices))

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> "Strings":
        """Extract the given spans of ``data``, which must be sorted and non-overlapping."""
        bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel()])
        return Strings(self.data, bounds).take(np.arange(1, 2 * len(starts), 2))

    def distinct(self) -> tuple["Strings", np.ndarray]:
        """Dictionary-encode the strings, returning the distinct values and each string's index."""
        encoded = self.arrow().dictionary_encode()
        return Strings.of(encoded.dictionary), encoded.indices.to_numpy()

    def runs(self, byte_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of maximal runs of bytes in ``byte_mask`` within each string."""
        in_run = byte_mask.take(self.data)
        continues_run = np.zeros(len(in_run) + 1, bool)
        continues_run[1:-1] = in_run[1:] & in_run[:-1]
        continues_run[self.offsets] = False
        return (
            np.flatnonzero(in_run & ~continues_run[:-1]),
            np.flatnonzero(in_run & ~continues_run[1:]) + 1,
        )

    def group(self, positions: np.ndarray) -> np.ndarray:
        """Return the offsets that group sorted positions in ``data`` into one list per string."""
        return np.searchsorted(positions, self.offsets)
