"""Compute exact sums and products of integer vectors in one pass, with arbitrary precision."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.llm.batches import Batches, map_batches

# With this limb width and chunk size, sums of limb products are exact in double precision.
_LIMB_BITS = 16
_ROWS_PER_CHUNK = 1 << 14
# Tasks emit partial sums as digits of this width so that Spark can aggregate them as longs.
_DIGIT_BITS = 32


@dataclass(frozen=True)
class Scatter:
    """The number of vectors, their ``sums``, and ``count ** 2`` times their covariance matrix.

    The arrays hold Python integers.
    """

    count: int
    sums: np.ndarray
    matrix: np.ndarray


def to_matrix(vectors: pa.ListArray, width: int, fill: int) -> np.ndarray:
    """Stack vectors as matrix rows, truncated to ``width``, with ``fill`` for missing values."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    matrix = np.full((len(vectors), lengths.max(initial=width)), fill, np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().fill_null(
        fill
    )
    return matrix[:, :width]


def compute_exact_scatter(vectors: DataFrame, fill: int) -> Scatter:
    """Compute the scatter of a single-column DataFrame of vectors without nulls.

    Short vectors are padded with ``fill``. Each task emits one upper triangle of products,
    regardless of its row count.
    """

    def sum_moments(batches: Batches) -> Batches:
        total = np.zeros((1, 1), object)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_CHUNK):
                partial = _compute_moments(
                    batch.column(0)[start : start + _ROWS_PER_CHUNK], fill
                )
                partial, total = sorted((partial, total), key=len)
                total[: len(partial), : len(partial)] += partial
        yield from _to_digit_batches(total)

    digits = map_batches(
        vectors, sum_moments, "row long, column long, shift long, digit long"
    )
    digit_sums = digits.groupBy("row", "column", "shift").agg(F.sum("digit")).toArrow()
    rows, columns, shifts, values = (column.to_numpy() for column in digit_sums.columns)
    moments = np.zeros((columns.max(initial=0) + 1,) * 2, object)
    np.add.at(moments, (rows, columns), values.astype(object) << shifts.astype(object))
    moments += np.triu(moments, 1).T
    count, sums = moments[0, 0], moments[0, 1:]
    return Scatter(
        count, sums + count * fill, count * moments[1:, 1:] - np.outer(sums, sums)
    )


def _compute_moments(vectors: pa.ListArray, fill: int) -> np.ndarray:
    """Sum the outer products of ``(1, x - fill)``. Padding contributes zero."""
    values = to_matrix(vectors, vectors.value_lengths().to_numpy().max(), fill)
    column_mins = values.min(axis=0)
    unsigned = np.insert((values - column_mins).view(np.uint64), 0, 1, axis=1)
    shifts = range(0, int(unsigned.max()).bit_length(), _LIMB_BITS)
    limbs = {
        shift: ((unsigned >> shift) % (1 << _LIMB_BITS)).astype(float)
        for shift in shifts
    }
    moments = sum(
        (limbs[shift_a].T @ limbs[shift_b]).astype(np.int64).astype(object)
        << (shift_a + shift_b)
        for shift_a in shifts
        for shift_b in shifts
    )
    offset = np.array([0, *(value - fill for value in column_mins.tolist())], object)
    cross_terms = np.outer(offset, moments[0])
    return (
        moments + cross_terms + cross_terms.T + len(values) * np.outer(offset, offset)
    )


def _to_digit_batches(matrix: np.ndarray) -> Batches:
    rows, columns = np.triu_indices(len(matrix))
    signs = np.sign(matrix[rows, columns])
    remaining = np.abs(matrix[rows, columns])
    shift = 0
    while remaining.any():
        digits = (signs * (remaining % (1 << _DIGIT_BITS))).astype(np.int64)
        keys = {"row": rows, "column": columns, "shift": np.full(len(rows), shift)}
        yield pa.record_batch({**keys, "digit": digits})
        remaining = remaining >> _DIGIT_BITS
        shift = shift + _DIGIT_BITS
