"""Fit, apply and validate a whitening transform over all vectors in a DataFrame.

The data collected or sent to tasks scales with the number of dimensions, never with the row count.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, isnotnull

from logmill.llm.batches import Batches, map_batches, with_computed_columns
from logmill.llm.whitening.polynomial import characteristic_polynomial
from logmill.llm.whitening.scatter import to_matrix, compute_exact_scatter
from logmill.llm.whitening.spectrum import RootInterval, null_space, find_positive_roots


@dataclass(frozen=True)
class WhiteningModel:
    """The ``count`` and exact ``sums`` of the training vectors, and their principal components.

    ``components`` has one unit eigenvector of the covariance per row, by descending ``variances``.
    ``explained`` is each component's explained variance ratio, relative to all dimensions.
    """

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    fill: int

    def apply(self, vectors: pa.ListArray) -> np.ndarray:
        """Whiten the vectors, subtracting the integer part of the mean before any rounding."""
        values = to_matrix(vectors, len(self.sums), self.fill)
        mean_int = np.array([total // self.count for total in self.sums], np.int64)
        mean_frac = np.array([total % self.count / self.count for total in self.sums])
        abs_diff = (np.maximum(values, mean_int) - np.minimum(values, mean_int)).view(
            np.uint64
        )
        centred = np.where(values < mean_int, -1.0, 1.0) * abs_diff - mean_frac
        return centred @ self.components.T / np.sqrt(self.variances)


def is_complete(vector: Column | str) -> Column:
    """Return true if the vector is non-null and contains no nulls."""
    return forall(vector, isnotnull).eqNullSafe(True)


def fit_whitening(
    vectors: DataFrame,
    num_components: int = 32,
    vector_col: str = "vector",
    fill: int = 0,
) -> WhiteningModel:
    """Fit the top principal components of integer vectors, using the population covariance.

    Vectors that are null or contain nulls are skipped. Short or empty vectors are padded with
    ``fill``, and duplicates are counted each time. Zero-variance directions cannot be whitened and
    are dropped, so empty input or all-identical vectors give no components. Repeated eigenvalues
    get a deterministic orthonormal basis of their eigenspace. The result does not depend on row
    order or partitioning. Other columns are not read.
    """
    spark = vectors.sparkSession
    valid_df = vectors.filter(is_complete(vector_col)).select(
        col(vector_col).cast("array<long>")
    )
    scatter = compute_exact_scatter(valid_df.toDF("vector"), fill)
    roots, eigenvalues = [], []
    for root in find_positive_roots(characteristic_polynomial(spark, scatter.matrix)):
        if (
            num_needed := min(root.multiplicity, num_components - len(eigenvalues))
        ) < 1:
            break
        roots.append(root._replace(multiplicity=num_needed))
        eigenvalues += [root.high] * num_needed
    return WhiteningModel(
        scatter.count,
        scatter.sums.tolist(),
        _compute_eigenvectors(spark, scatter.matrix, roots),
        np.array([float(value / scatter.count**2) for value in eigenvalues]),
        np.array([float(value / scatter.matrix.trace()) for value in eigenvalues]),
        fill,
    )


def whiten(
    vectors: DataFrame, model: WhiteningModel, vector_col: str = "vector"
) -> DataFrame:
    """Add ``whitened``: each vector centred, projected and scaled by each component's std dev.

    The result is null for vectors that are null or contain nulls. Entries beyond the fitted
    dimensions are ignored. An existing ``whitened`` column is replaced and all other columns are
    preserved. Requires no shuffle.
    """

    def project(column: pa.ListArray) -> list[pa.Array]:
        coordinates = model.apply(column)
        null_mask = column.is_null().to_numpy(zero_copy_only=False)
        null_mask[pc.list_parent_indices(column).filter(column.flatten().is_null())] = (
            True
        )
        offsets = np.arange(len(column) + 1, dtype=np.int32) * coordinates.shape[1]
        return [
            pa.ListArray.from_arrays(
                offsets, coordinates.ravel(), mask=pa.array(null_mask)
            )
        ]

    return with_computed_columns(vectors, vector_col, "whitened array<double>", project)


def identity_error(
    vectors: DataFrame, model: WhiteningModel, vector_col: str = "vector"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    This measures rounding error on the training vectors, and drift on other vectors.
    """
    size = len(model.variances) + 1

    def sum_moments(batches: Batches) -> Batches:
        total = np.zeros((size, size))
        for batch in batches:
            augmented = np.insert(model.apply(batch.column(0)), 0, 1, axis=1)
            total += augmented.T @ augmented
        yield pa.record_batch({"cell": np.arange(total.size), "product": total.ravel()})

    valid_df = vectors.filter(is_complete(vector_col)).select(vector_col).toDF("vector")
    partial_sums = map_batches(valid_df, sum_moments, "cell long, product double")
    totals = (
        partial_sums.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    moments = np.zeros((size, size))
    moments.flat[totals["cell"].to_numpy()] = totals["product"].to_numpy()
    means = moments / max(moments[0, 0], 1)
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.identity(size - 1)).max(initial=0))


def _compute_eigenvectors(
    spark: SparkSession, matrix: np.ndarray, roots: list[RootInterval]
) -> np.ndarray:
    """Compute the eigenvectors of all roots in parallel Spark tasks."""

    def solve(batches: Batches) -> Batches:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            basis = null_space(matrix, roots[index]).tolist()
            yield pa.record_batch({"root": [index], "basis": [basis]})

    eigenspaces = map_batches(
        spark.range(len(roots)), solve, "root long, basis array<array<double>>"
    )
    vectors = [vector for _, basis in sorted(eigenspaces.collect()) for vector in basis]
    return np.array(vectors).reshape(len(vectors), len(matrix))
