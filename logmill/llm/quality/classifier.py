"""Kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random Features for
Large-Scale Kernel Machines", 2007), so the model is linear and is fitted in one aggregation pass
over all labelled rows. Only those sums and a histogram, both fixed-size, reach the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, stddev_pop, xxhash64

from logmill.llm.batches import map_batches, part_count, with_computed_columns
from logmill.llm.quality.statistics import STATISTIC_NAMES, compute_text_statistics
from logmill.llm.strings import Strings, to_list_array
from logmill.runtime.scratch import materialize_with_count

# Calibration uses out-of-fold scores: each row is scored by a model fitted on the other folds.
NUM_FOLDS = 4
_CALIBRATION_BINS = 200
_ROWS_PER_TASK = 500_000
# Each statistic is clipped to this many standard deviations from its mean.
_MAX_Z_SCORE = 4.0


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, std: np.ndarray, size: int, bandwidth: float, seed: int
    ) -> "FourierFeatures":
        """Sample a map for ``exp(-|x - y|**2 / (2 * bandwidth**2))`` on standardised statistics."""
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(scale=1 / bandwidth, size=(len(mean), size))
        return cls(mean, std, frequencies, rng.uniform(0, 2 * np.pi, size))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return each row's features, with a constant 1 appended for the intercept."""
        z_scores = np.clip(
            (statistics - self.centre) / self.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        features = np.cos(z_scores @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """The feature map, the regression weights, and the points of the calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add or replace the ``statistics`` column, which is the only input to scoring.

    All statistics are 0 for null or empty text, and long text is not truncated. Rows are processed
    independently, including duplicates, and empty input yields empty output.
    """

    def compute_statistics(texts: pa.Array) -> list[pa.Array]:
        values = compute_text_statistics(Strings.of(texts)).astype(np.float32)
        return [
            to_list_array(
                values.ravel(), len(STATISTIC_NAMES) * np.arange(len(texts) + 1)
            )
        ]

    return with_computed_columns(
        docs, text_col, "statistics array<float>", compute_statistics
    )


def train_quality_model(
    df: DataFrame,
    label_col: str = "quality",
    size: int = 256,
    bandwidth: float = 6.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model with ``size`` features on all rows labelled 0 or 1.

    ``df`` must come from ``with_statistics``. Rows with a null or any other label are used only to
    standardise the statistics, and rows are not deduplicated. If only one class is present, the
    model always predicts that class. With no labelled rows, it predicts 0.5.
    """
    features = FourierFeatures.draw(*_compute_mean_and_std(df), size, bandwidth, seed)
    # Duplicates have equal statistics and hash to the same fold, preventing leakage in calibration.
    labelled, count = materialize_with_count(
        df.filter(col(label_col).isin(0, 1)).select(
            "statistics",
            col(label_col).cast("double").alias("label"),
            pmod(xxhash64("statistics"), lit(NUM_FOLDS)).alias("fold"),
        )
    )
    if not count:
        return QualityModel(features, np.zeros(size + 1), np.zeros(1), np.full(1, 0.5))
    labelled = labelled.coalesce(part_count(labelled, count, _ROWS_PER_TASK))
    gram_by_fold = _build_normal_equations(labelled, features)
    total_gram = gram_by_fold.sum(axis=0)
    oof_weights = np.array(
        [_solve_ridge(total_gram - gram, penalty) for gram in gram_by_fold]
    )
    curve = pool_adjacent_violators(
        _build_score_histogram(labelled, features, oof_weights)
    )
    return QualityModel(features, _solve_ridge(total_gram, penalty), *curve)


def score_quality(
    df: DataFrame, model: QualityModel, score_col: str = "score"
) -> DataFrame:
    """Add ``score_col``, the probability of label 1, to the output of ``with_statistics``.

    Identical texts get the same score, and text with no words, including null, scores 0. Empty
    input yields empty output. An existing ``score_col`` is replaced, so pass a different name to
    keep an earlier score.
    """

    def score_batch(column: pa.Array) -> list[np.ndarray]:
        statistics = _to_matrix(column)
        scores = np.interp(
            model.features(statistics) @ model.weights, model.raw, model.calibrated
        )
        return [
            np.where(
                statistics[:, STATISTIC_NAMES.index("words")] > 0, scores.round(9), 0.0
            )
        ]

    return with_computed_columns(df, "statistics", f"`{score_col}` double", score_batch)


def pool_adjacent_violators(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression and return the mean score and mean label of each pool of bins.

    ``bins`` must be sorted by score. Each bin is (row count, sum of scores, sum of labels).
    """
    pools: list[np.ndarray] = []
    for pool in bins:
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools).T
    return score_sums / counts, label_sums / counts


def _to_matrix(statistics: pa.ListArray) -> np.ndarray:
    return (
        statistics.flatten()
        .to_numpy()
        .reshape(len(statistics), len(STATISTIC_NAMES))
        .astype(float)
    )


def _compute_mean_and_std(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each statistic's mean and standard deviation.

    The standard deviation has a lower bound to avoid amplifying near-constant statistics.
    """
    columns = [col("statistics")[i] for i in range(len(STATISTIC_NAMES))]
    aggregates = df.agg(*map(avg, columns), *map(stddev_pop, columns)).first()
    mean, std = np.array([value or 0.0 for value in aggregates]).reshape(2, -1)
    return mean, np.maximum(std, 0.05)


def _build_normal_equations(
    labelled: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return each fold's Gram matrix of the features, with the label as the last column."""
    width = len(features.phases) + 2
    triu_idx = np.triu_indices(width)

    def accumulate_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((NUM_FOLDS, width, width))
        for batch in batches:
            values = np.column_stack(
                [features(_to_matrix(batch["statistics"])), batch["label"]]
            )
            for fold in range(NUM_FOLDS):
                fold_values = values[batch["fold"].to_numpy() == fold]
                gram[fold] += fold_values.T @ fold_values
        entries = gram[:, *triu_idx].ravel()
        yield pa.record_batch({"entry": np.arange(len(entries)), "value": entries})

    partial_sums = map_batches(labelled, accumulate_gram, "entry long, value double")
    totals = (
        partial_sums.groupBy("entry")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("entry")
    )
    gram = np.zeros((NUM_FOLDS, width, width))
    gram[:, *triu_idx] = gram[:, *triu_idx[::-1]] = (
        totals["value"].to_numpy().reshape(NUM_FOLDS, -1)
    )
    return gram


def _solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for the ridge regression weights, with a negligible penalty on the intercept."""
    penalties = np.append(np.full(len(gram) - 2, penalty), 1e-6)
    return np.linalg.solve(gram[:-1, :-1] + np.diag(penalties), gram[:-1, -1])


def _build_score_histogram(
    labelled: DataFrame, features: FourierFeatures, oof_weights: np.ndarray
) -> np.ndarray:
    """Build the histogram of out-of-fold scores for ``pool_adjacent_violators``."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = (
                features(_to_matrix(batch["statistics"]))
                * oof_weights[batch["fold"].to_numpy()]
            )
            yield pa.record_batch(
                {"raw": terms.sum(axis=1).clip(0, 1), "label": batch["label"]}
            )

    bins = (
        map_batches(labelled, score_batches, "raw double, label double")
        .groupBy(F.round(col("raw") * _CALIBRATION_BINS))
        .agg(F.count("*"), F.sum("raw"), F.sum("label"))
    )
    return np.array(sorted(bins.collect()))[:, 1:]
