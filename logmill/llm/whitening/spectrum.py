"""Isolate eigenvalues as roots of the characteristic polynomial and compute their eigenvectors.

A symmetric matrix has only real eigenvalues, so Descartes' rule of signs counts the roots above a
point exactly. Bisection on those counts, in integer arithmetic, isolates the roots and gives their
multiplicities. Inverse iteration then finds the null space of the shifted matrix, with enough
decimal precision that the smallest eigenvalue is not lost in the rounding error of the largest.
"""

import decimal
import random
from collections.abc import Iterator, Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

# Roots are refined to this many bits. Roots equal at this precision count as one repeated root.
ROOT_BITS = 128
# Each inverse iteration gains roughly ROOT_BITS bits of accuracy.
_ITERATIONS = 2


class RootInterval(NamedTuple):
    """A half-open interval ``(low, high]`` that contains ``multiplicity`` roots."""

    low: Fraction
    high: Fraction
    multiplicity: int


def find_positive_roots(polynomial: Sequence[int]) -> Iterator[RootInterval]:
    """Yield the positive roots, largest first, of a monic polynomial with only real roots >= 0."""
    trace = -polynomial[-2] if len(polynomial) > 1 else 0
    zero = Fraction(0)
    upper_bound = Fraction(1 << trace.bit_length())
    # Each entry holds an interval and the number of roots above each endpoint.
    stack = [(zero, upper_bound, count_roots_above(polynomial, zero), 0)]
    while stack:
        low, high, above_low, above_high = stack.pop()
        if above_low == above_high:
            continue
        if (high - low) * 2**ROOT_BITS <= low:
            yield RootInterval(low, high, above_low - above_high)
            continue
        mid = (low + high) / 2
        if above_low - above_high > 1:
            above_mid = count_roots_above(polynomial, mid)
        else:
            # The sign flips once per root above the point, which is enough to locate a single root.
            above_mid = above_high + (
                next(_taylor_coefficients(polynomial, mid)) * (-1) ** above_high < 0
            )
        stack += [(low, mid, above_low, above_mid), (mid, high, above_mid, above_high)]


def count_roots_above(polynomial: Sequence[int], point: Fraction) -> int:
    """Count the roots greater than ``point``, with multiplicity."""
    signs = [coeff > 0 for coeff in _taylor_coefficients(polynomial, point) if coeff]
    return sum(prev != curr for prev, curr in pairwise(signs))


def _taylor_coefficients(polynomial: Sequence[int], point: Fraction) -> Iterator[int]:
    """Yield the Taylor coefficients at ``point``, each scaled by a positive factor.

    The denominator of ``point`` must be a power of 2.
    """
    numerator = point.numerator
    bits = point.denominator.bit_length() - 1
    coeffs = [coeff << bits * i for i, coeff in enumerate(reversed(polynomial))]
    while coeffs:
        coeffs = list(accumulate(coeffs, lambda acc, coeff: acc * numerator + coeff))
        yield coeffs.pop()


def null_space(matrix: np.ndarray, root: RootInterval) -> np.ndarray:
    """Return a root's orthonormal eigenvectors as rows, with the largest-magnitude entry positive."""
    condition_bits = int(matrix.trace() / root.low).bit_length()
    with decimal.localcontext(prec=(2 * ROOT_BITS + condition_bits) // 3):
        # Shift just outside the interval, so the matrix is nonsingular and the whole eigenspace is
        # amplified evenly.
        exact_shift = 2 * root.high - root.low
        shift = Decimal(exact_shift.numerator) / exact_shift.denominator
        lu, perm = _lu_factorise(matrix - shift * np.identity(len(matrix), object))
        rng = random.Random(0)
        initial = [
            [Decimal(rng.gauss()) for _ in matrix] for _ in range(root.multiplicity)
        ]
        vectors = np.array(initial)
        for _ in range(_ITERATIONS):
            vectors = _orthonormalise(_lu_solve(lu, vectors.T[perm]).T)
    vectors = vectors.astype(float)
    largest = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=1)[:, None], axis=1
    )
    return vectors * np.sign(largest)


def _lu_factorise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorise in place with partial pivoting, returning the LU factors and row permutation."""
    perm = np.arange(len(matrix))
    for k in range(len(matrix)):
        swap = [k, k + np.abs(matrix[k:, k]).argmax()]
        trailing = slice(k + 1, None)
        matrix[swap], perm[swap] = matrix[swap[::-1]], perm[swap[::-1]]
        matrix[trailing, k] /= matrix[k, k]
        matrix[trailing, trailing] -= np.outer(matrix[trailing, k], matrix[k, trailing])
    return matrix, perm


def _lu_solve(lu: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    for row in range(len(lu)):
        rhs[row + 1 :] -= np.outer(lu[row + 1 :, row], rhs[row])
    for row in reversed(range(len(lu))):
        rhs[row] /= lu[row, row]
        rhs[:row] -= np.outer(lu[:row, row], rhs[row])
    return rhs


def _orthonormalise(vectors: np.ndarray) -> np.ndarray:
    for i, vector in enumerate(vectors):
        for basis_vector in vectors[:i]:
            vector -= (vector @ basis_vector) * basis_vector
        vector /= (vector @ vector).sqrt()
    return vectors
