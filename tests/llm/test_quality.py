"""Test quality classifier components against their definitions, and accuracy on held-out texts."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from logmill.llm.quality.classifier import (
    FourierFeatures,
    pool_adjacent_violators,
    score_quality,
    train_quality_model,
    with_statistics,
)
from logmill.llm.quality.statistics import STATISTIC_NAMES, compute_text_statistics
from logmill.llm.strings import Strings
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_prose,
    to_sorted_tuples,
)

LABELLED_SCHEMA = "doc_id long, text string, quality int"
# Transformations that generate synthetic low-quality texts.
CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "$$$ "),
    lambda text: (text[:40] + "\n") * 20,
]


def make_labelled_rows(seed, count):
    rng = random.Random(seed)
    texts = (random_prose(rng, rng.randint(20, 300)) for _ in range(count))
    return [
        (n, t, 1) if n % 3 else (n, rng.choice(CORRUPTIONS)(t), 0)
        for n, t in enumerate(texts)
    ]


def test_computes_statistics_for_short_text():
    null_stats, values = compute_text_statistics(
        Strings.of([None, b"Ab ab.\n7 $\n7 $"])
    )
    stats = dict(zip(STATISTIC_NAMES, values, strict=True))
    assert not null_stats.any()
    assert np.expm1([stats["words"], stats["line_length"]]) == pytest.approx([6, 4])
    ratios = [
        "upper_case",
        "symbols",
        "repeated_words",
        "repeated_lines",
        "finished_lines",
    ]
    assert [stats[name] ** 2 for name in ratios] == pytest.approx(
        [1 / 14, 1 / 7, *[1 / 3] * 3]
    )


@given(st.lists(st.text("aB .\né", max_size=20).map(str.encode), min_size=1))
def test_statistics_do_not_depend_on_neighbouring_texts(texts):
    unbatched = np.vstack(
        [compute_text_statistics(Strings.of([text])) for text in texts]
    )
    assert (compute_text_statistics(Strings.of(texts)) == unbatched).all()


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).uniform(-2, 2, (20, 3))
    features = FourierFeatures.draw(np.zeros(3), np.ones(3), 20_000, 1.5, 0)(points)[
        :, :-1
    ]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert (
        np.abs(features @ features.T - np.exp(-squared_distances / (2 * 1.5**2))).max()
        < 0.03
    )


@given(st.lists(st.integers(0, 1), min_size=1, max_size=12))
def test_calibration_matches_isotonic_regression(labels):
    indices = range(len(labels))
    _, fitted = pool_adjacent_violators(
        np.array([(1, n, labels[n]) for n in indices], float)
    )
    expected = {
        max(
            min(np.mean(labels[a : b + 1]) for b in indices[n:])
            for a in indices[: n + 1]
        )
        for n in indices
    }
    assert list(fitted) == sorted(fitted) and set(fitted) == expected


def test_ridge_solution_classifies_held_out_texts(spark):
    train_df = with_statistics(
        make_documents_df(
            spark, [*make_labelled_rows(0, 600), *EDGE_CASE_ROWS], LABELLED_SCHEMA
        ).repartition(5)
    )
    model = train_quality_model(train_df)
    labelled_rows = train_df.where("quality IS NOT NULL").collect()
    features = model.features(np.array([row.statistics for row in labelled_rows]))
    residuals = features @ model.weights - [row.quality for row in labelled_rows]
    assert (
        np.abs(features.T @ residuals + 0.1 * np.append(model.weights[:-1], 0)).max()
        < 1e-4
    )

    held_out_df = score_quality(
        with_statistics(
            make_documents_df(spark, make_labelled_rows(1, 300), LABELLED_SCHEMA)
        ),
        model,
    )
    assert (
        np.mean([(row.score >= 0.7) == row.quality for row in held_out_df.collect()])
        > 0.98
    )

    edge_case_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, random_prose(random.Random(2), 300_000))]
    )
    scores = (
        score_quality(with_statistics(edge_case_df), model)
        .select("doc_id", "score")
        .collect()
    )
    assert len(set(scores)) < len(scores) == len(EDGE_CASE_ROWS) + 1
    assert all(0 <= score <= (doc_id not in (-1, -2, -3)) for doc_id, score in scores)


def test_calibrated_scores_match_reference_on_noisy_labels(spark):
    noisy_rows = [
        (n, text, label ^ (n % 7 == 0)) for n, text, label in make_labelled_rows(2, 200)
    ]
    train_df = with_statistics(
        make_documents_df(spark, noisy_rows, LABELLED_SCHEMA).repartition(3)
    )
    model = train_quality_model(train_df, size=32)
    scored_df = score_quality(train_df, model).selectExpr(
        "*", "pmod(xxhash64(statistics), 4) AS fold"
    )
    scored_pdf = scored_df.select("statistics", "quality", "fold", "score").toPandas()
    features = model.features(np.stack(scored_pdf.statistics))
    labels = scored_pdf.quality.to_numpy()
    folds = scored_pdf.fold.to_numpy()

    def fit_predict_ridge(train_mask):
        penalties = np.diag([0.1] * 32 + [1e-6]) ** 0.5
        targets = np.append(labels[train_mask], np.zeros(33))
        return (
            features
            @ np.linalg.lstsq(np.vstack([features[train_mask], penalties]), targets)[0]
        )

    raw_scores = np.choose(
        folds, [fit_predict_ridge(folds != fold) for fold in range(4)]
    ).clip(0, 1)
    bins = np.round(raw_scores * 200)
    fitted_by_bin = {
        bin_id: max(
            min(
                labels[(low <= bins) & (bins <= high)].mean()
                for high in {*bins[bins >= bin_id]}
            )
            for low in {*bins[bins <= bin_id]}
        )
        for bin_id in {*bins}
    }
    fitted = np.array([fitted_by_bin[bin_id] for bin_id in bins])
    curve = [(raw_scores[fitted == value].mean(), value) for value in sorted({*fitted})]
    expected = np.interp(fit_predict_ridge(slice(None)), *zip(*curve, strict=True))
    assert len(curve) > 2 and scored_pdf.score.to_numpy() == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([None, 7], 0.5), ([1], 1), ([0, 0], 0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    rows = [(1, "some text", label) for label in labels]
    model = train_quality_model(
        with_statistics(make_documents_df(spark, rows, LABELLED_SCHEMA)), size=8
    )
    scored_df = score_quality(
        with_statistics(make_documents_df(spark, [(1, "other words")])), model
    )
    assert to_sorted_tuples(scored_df.select("score")) == [(score,)]
