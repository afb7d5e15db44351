"""Compute the exact characteristic polynomial of an integer matrix.

The matrix is reduced to Hessenberg form modulo a prime, and its polynomial is computed by a
recurrence (Cohen, "A Course in Computational Algebraic Number Theory", 1993, section 2.2). Primes
are independent, so they are distributed across tasks and the results are combined with the Chinese
remainder theorem (CRT). Polynomials are lists of coefficients, constant term first.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from logmill.llm.batches import Batches, map_batches

# The product of two residues below this limit fits in a long.
_PRIME_LIMIT = 1 << 31
_SIEVE_WIDTH = 1 << 16


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Return ``det(t * I - matrix)`` for a positive semi-definite matrix of Python integers."""
    primes = select_crt_primes(matrix)

    def compute_residues(batches: Batches) -> Batches:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            residues = polynomial_modulo(matrix, primes[index])
            yield pa.record_batch({"prime": [primes[index]], "residues": [residues]})

    residues_df = map_batches(
        spark.range(len(primes)), compute_residues, "prime long, residues array<long>"
    )
    return chinese_remainder(residues_df.collect())


def select_crt_primes(matrix: np.ndarray) -> list[int]:
    """Select primes whose product exceeds twice the magnitude of every coefficient.

    A coefficient is a sum of principal minors, and by Hadamard's inequality no such minor of a
    semi-definite matrix exceeds the product of its diagonal.
    """
    bound = 2 * math.prod(1 + entry for entry in matrix.diagonal())
    primes = []
    candidates = _descending_primes()
    while bound:
        primes.append(next(candidates))
        bound //= primes[-1]
    return primes


def polynomial_modulo(matrix: np.ndarray, prime: int) -> list[int]:
    """Return the characteristic polynomial modulo ``prime``."""
    hessenberg = _reduce_to_hessenberg((matrix % prime).astype(np.int64), prime)
    # Row k holds the polynomial of the leading k by k block.
    block_polys = np.zeros((len(hessenberg) + 1,) * 2, np.int64)
    block_polys[0, 0] = 1
    subdiag_products = np.ones(len(hessenberg), np.int64)
    for k in range(len(hessenberg)):
        subdiag_products[:k] = subdiag_products[:k] * hessenberg[k, k - 1] % prime
        weights = subdiag_products[: k + 1] * hessenberg[: k + 1, k] % prime
        lower_terms = (weights[:, None] * block_polys[: k + 1] % prime).sum(axis=0)
        block_polys[k + 1] = (np.roll(block_polys[k], 1) - lower_terms) % prime
    return block_polys[-1].tolist()


def chinese_remainder(
    residues_by_prime: Iterable[tuple[int, Sequence[int]]],
) -> list[int]:
    """Return the integers of least magnitude that have the given residues modulo each prime."""
    modulus, values = 1, 0
    for prime, residues in residues_by_prime:
        multipliers = (
            (np.array(residues, object) - values) * pow(modulus, -1, prime) % prime
        )
        modulus, values = modulus * prime, values + modulus * multipliers
    return [value - modulus if 2 * value > modulus else value for value in values]


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Zero the entries below the subdiagonal in place, preserving the characteristic polynomial."""
    for row in range(1, len(matrix) - 1):
        pivot_offsets = np.flatnonzero(matrix[row:, row - 1])
        if not len(pivot_offsets):
            continue
        swap = [row, row + pivot_offsets[0]]
        matrix[swap] = matrix[swap[::-1]]
        matrix[:, swap] = matrix[:, swap[::-1]]
        factors = (
            matrix[row + 1 :, row - 1]
            * pow(int(matrix[row, row - 1]), -1, prime)
            % prime
        )
        matrix[row + 1 :] = (matrix[row + 1 :] - factors[:, None] * matrix[row]) % prime
        matrix[:, row] = (
            matrix[:, row] + (matrix[:, row + 1 :] * factors % prime).sum(axis=1)
        ) % prime
    return matrix


def _descending_primes() -> Iterator[int]:
    for low in range(_PRIME_LIMIT - _SIEVE_WIDTH, 0, -_SIEVE_WIDTH):
        is_prime = np.ones(_SIEVE_WIDTH, bool)
        for divisor in (2, *range(3, math.isqrt(_PRIME_LIMIT) + 1, 2)):
            is_prime[-low % divisor :: divisor] = False
        yield from (low + np.flatnonzero(is_prime)[::-1]).tolist()
